-- The latest valid rating per viewer and movie.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                               ORDER BY rated_at DESC, received_at DESC, rating DESC) AS rn
  FROM ratings
  WHERE rating BETWEEN 1 AND 5 AND rated_at >= 946684800 AND rated_at < 1893456000
)
SELECT user_id, movie_id, rating, to_timestamp(rated_at) AS rated_at, received_at
FROM ranked WHERE rn = 1
