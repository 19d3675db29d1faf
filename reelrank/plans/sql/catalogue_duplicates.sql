-- Groups of two or more movie ids with the same normalised title and genres text.
WITH keyed AS (
  SELECT regexp_replace(regexp_replace(title, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS title_key,
         genres, movie_id
  FROM movies
)
SELECT title_key, genres, list(movie_id ORDER BY movie_id) AS movie_ids, count(*) AS num_movies
FROM keyed
GROUP BY title_key, genres
HAVING count(*) >= 2
