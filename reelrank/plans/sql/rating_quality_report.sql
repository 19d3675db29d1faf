-- Failing rows per data-quality check.
WITH flags AS (
  SELECT r.*,
         r.user_id NOT IN (SELECT user_id FROM viewers WHERE user_id IS NOT NULL) AS unknown_user,
         r.movie_id NOT IN (SELECT movie_id FROM movies WHERE movie_id IS NOT NULL) AS unknown_movie,
         (r.rated_at >= 946684800 AND r.rated_at < 1893456000) AS in_range
  FROM ratings r
),
c AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE rating IS NULL) AS null_rating,
         count(*) FILTER (WHERE rating IS NOT NULL AND rating NOT BETWEEN 1 AND 5) AS rating_out_of_scale,
         count(*) FILTER (WHERE rated_at IS NULL) AS null_rated_at,
         count(*) FILTER (WHERE rated_at IS NOT NULL AND NOT in_range) AS rated_at_out_of_range,
         count(*) FILTER (WHERE unknown_user) AS unknown_user,
         count(*) FILTER (WHERE unknown_movie) AS unknown_movie,
         count(*) FILTER (WHERE in_range AND floor(epoch(received_at)) - rated_at > 86400) AS late_arrival
  FROM flags
),
d AS (SELECT count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM ratings)),
p AS (SELECT count(*) AS distinct_pairs FROM (SELECT DISTINCT user_id, movie_id FROM ratings))
SELECT check_name, CAST(failing_rows AS BIGINT) AS failing_rows FROM (
  SELECT 'null_rating' AS check_name, null_rating AS failing_rows FROM c
  UNION ALL SELECT 'rating_out_of_scale', rating_out_of_scale FROM c
  UNION ALL SELECT 'null_rated_at', null_rated_at FROM c
  UNION ALL SELECT 'rated_at_out_of_range', rated_at_out_of_range FROM c
  UNION ALL SELECT 'unknown_user', unknown_user FROM c
  UNION ALL SELECT 'unknown_movie', unknown_movie FROM c
  UNION ALL SELECT 'exact_repeat', c.n - d.distinct_rows FROM c, d
  UNION ALL SELECT 'repeated_pair', c.n - p.distinct_pairs FROM c, p
  UNION ALL SELECT 'late_arrival', late_arrival FROM c
)
