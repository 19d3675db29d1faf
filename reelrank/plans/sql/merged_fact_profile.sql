-- Null counts per column of the merged rating fact.
WITH f AS (
  SELECT r.user_id, r.movie_id, r.rating, r.rated_at, r.received_at,
         v.gender, v.age, v.occupation, v.zip_code, m.title,
         string_split(m.genres, '|') AS genres,
         CAST(nullif(regexp_extract(m.title, '\(([0-9]{4})\)', 1), '') AS INTEGER) AS year
  FROM ratings r JOIN viewers v ON r.user_id = v.user_id JOIN movies m ON r.movie_id = m.movie_id
),
c AS (
  SELECT count(*) AS n,
         count(*) - count(user_id) AS user_id, count(*) - count(movie_id) AS movie_id,
         count(*) - count(rating) AS rating, count(*) - count(rated_at) AS rated_at,
         count(*) - count(received_at) AS received_at, count(*) - count(gender) AS gender,
         count(*) - count(age) AS age, count(*) - count(occupation) AS occupation,
         count(*) - count(zip_code) AS zip_code, count(*) - count(title) AS title,
         count(*) - count(genres) AS genres, count(*) - count(year) AS year
  FROM f
)
SELECT column_name, data_type, null_count, n AS row_count, 12 AS column_count
FROM c, (VALUES
  ('user_id', 'bigint', 1), ('movie_id', 'bigint', 2), ('rating', 'int', 3), ('rated_at', 'bigint', 4),
  ('received_at', 'timestamp', 5), ('gender', 'string', 6), ('age', 'int', 7), ('occupation', 'int', 8),
  ('zip_code', 'string', 9), ('title', 'string', 10), ('genres', 'array<string>', 11), ('year', 'int', 12)
) AS t(column_name, data_type, pos),
LATERAL (SELECT CASE pos WHEN 1 THEN c.user_id WHEN 2 THEN c.movie_id WHEN 3 THEN c.rating
                         WHEN 4 THEN c.rated_at WHEN 5 THEN c.received_at WHEN 6 THEN c.gender
                         WHEN 7 THEN c.age WHEN 8 THEN c.occupation WHEN 9 THEN c.zip_code
                         WHEN 10 THEN c.title WHEN 11 THEN c.genres ELSE c.year END AS null_count)
