-- Rating volume and mean per release decade of the rated movie.
WITH m AS (
  SELECT movie_id, CAST(nullif(regexp_extract(title, '\(([0-9]{4})\)', 1), '') AS INTEGER) AS year FROM movies
)
SELECT m.year - m.year % 10 AS decade, count(*) AS num_ratings, avg(r.rating) AS mean_rating,
       count(DISTINCT r.movie_id) AS num_movies
FROM ratings r JOIN m ON r.movie_id = m.movie_id
WHERE r.rating BETWEEN 1 AND 5
GROUP BY 1
