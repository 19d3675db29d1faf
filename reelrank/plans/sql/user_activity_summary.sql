-- Per-viewer rating activity over all rows and valid rows.
WITH r AS (
  SELECT *, (rating BETWEEN 1 AND 5 AND rated_at >= 946684800 AND rated_at < 1893456000) IS TRUE AS valid
  FROM ratings
)
SELECT user_id,
       count(*) AS num_rows,
       count(*) FILTER (WHERE valid) AS num_valid,
       avg(rating) FILTER (WHERE valid) AS mean_rating,
       to_timestamp(min(rated_at) FILTER (WHERE valid)) AS first_rated_at,
       to_timestamp(max(rated_at) FILTER (WHERE valid)) AS last_rated_at,
       count(DISTINCT movie_id) FILTER (WHERE valid) AS num_movies
FROM r
GROUP BY user_id
