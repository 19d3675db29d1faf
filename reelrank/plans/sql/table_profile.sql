-- Null counts per column of the stored rating table.
WITH c AS (
  SELECT count(*) AS n,
         count(*) - count(user_id) AS user_id, count(*) - count(movie_id) AS movie_id,
         count(*) - count(rating) AS rating, count(*) - count(rated_at) AS rated_at,
         count(*) - count(received_at) AS received_at
  FROM ratings
)
SELECT column_name, data_type,
       CASE column_name WHEN 'user_id' THEN c.user_id WHEN 'movie_id' THEN c.movie_id
                        WHEN 'rating' THEN c.rating WHEN 'rated_at' THEN c.rated_at
                        ELSE c.received_at END AS null_count,
       n AS row_count, 5 AS column_count
FROM c, (VALUES ('user_id', 'bigint'), ('movie_id', 'bigint'), ('rating', 'int'),
                ('rated_at', 'bigint'), ('received_at', 'timestamp')) AS t(column_name, data_type)
