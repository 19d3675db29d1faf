-- Catalogued movies with more than 50 rating rows, as genre lists.
WITH counts AS (SELECT movie_id, count(*) AS num_ratings FROM ratings GROUP BY movie_id)
SELECT m.movie_id, string_split(m.genres, '|') AS genres, c.num_ratings
FROM movies m JOIN counts c ON m.movie_id = c.movie_id
WHERE c.num_ratings > 50
