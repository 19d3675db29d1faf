-- Each viewer's distinct liked genre elements, sorted by code point.
WITH liked AS (
  SELECT r.user_id, unnest(string_split(m.genres, '|')) AS genre
  FROM ratings r JOIN movies m ON r.movie_id = m.movie_id
  WHERE r.rating >= 4 AND m.genres IS NOT NULL
)
SELECT user_id, list_sort(list(DISTINCT genre)) AS preferred_genres
FROM liked
GROUP BY user_id
