-- The twenty most-rated movie ids with their row counts.
WITH c AS (SELECT movie_id, count(*) AS est_count FROM ratings GROUP BY movie_id)
SELECT CAST(row_number() OVER (ORDER BY est_count DESC, movie_id) AS INTEGER) AS rank, movie_id, est_count
FROM c
QUALIFY rank <= 20
