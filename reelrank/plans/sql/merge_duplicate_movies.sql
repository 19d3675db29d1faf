-- The latest valid rating per viewer and movie once duplicate catalogue entries share their smallest id.
WITH keyed AS (
  SELECT movie_id,
         min(movie_id) OVER (
           PARTITION BY regexp_replace(regexp_replace(title, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), genres
         ) AS kept_id
  FROM movies
),
replaced AS (SELECT movie_id, min(kept_id) AS kept_id FROM keyed WHERE movie_id <> kept_id GROUP BY movie_id),
moved AS (
  SELECT r.*, coalesce(p.kept_id, r.movie_id) AS kept
  FROM ratings r LEFT JOIN replaced p ON r.movie_id = p.movie_id
  WHERE rating BETWEEN 1 AND 5 AND rated_at >= 946684800 AND rated_at < 1893456000
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, kept
                               ORDER BY rated_at DESC, received_at DESC NULLS LAST, rating DESC, movie_id) AS rn
  FROM moved
)
SELECT user_id, kept AS movie_id, rating, to_timestamp(rated_at) AS rated_at, received_at, movie_id AS rated_movie_id
FROM ranked WHERE rn = 1
