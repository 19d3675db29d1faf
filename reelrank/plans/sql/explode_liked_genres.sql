-- One row per liked rating of a catalogued movie and element of its genre list.
SELECT r.user_id, r.movie_id, unnest(string_split(m.genres, '|')) AS genre
FROM ratings r JOIN movies m ON r.movie_id = m.movie_id
WHERE r.rating >= 4 AND m.genres IS NOT NULL
