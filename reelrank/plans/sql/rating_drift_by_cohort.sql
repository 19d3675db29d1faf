-- Month-over-month change of each (gender, age) cohort's mean rating per genre element.
WITH v AS (
  SELECT user_id, upper(regexp_replace(gender, '^\s+|\s+$', '', 'g')) AS gender, age, occupation FROM viewers
),
valid AS (
  SELECT * FROM v
  WHERE user_id IS NOT NULL AND gender IN ('M', 'F') AND age IN (1, 18, 25, 35, 45, 50, 56)
    AND occupation BETWEEN 0 AND 20
),
g AS (
  SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies WHERE genres IS NOT NULL
),
per_month AS (
  SELECT valid.gender, valid.age, g.genre,
         CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(r.rated_at / 86400) AS INTEGER)) AS DATE) AS month,
         count(*) AS num_ratings, avg(r.rating) AS mean_rating
  FROM ratings r JOIN valid ON r.user_id = valid.user_id JOIN g ON r.movie_id = g.movie_id
  WHERE r.rating BETWEEN 1 AND 5 AND r.rated_at >= 946684800 AND r.rated_at < 1893456000
  GROUP BY 1, 2, 3, 4
)
SELECT gender, age, genre, month, num_ratings, mean_rating,
       mean_rating - lag(mean_rating) OVER (PARTITION BY gender, age, genre ORDER BY month) AS change
FROM per_month
