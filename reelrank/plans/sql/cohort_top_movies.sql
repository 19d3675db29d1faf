-- The five best-rated movies per (gender, age) cohort, with titles.
WITH v AS (
  SELECT user_id, upper(regexp_replace(gender, '^\s+|\s+$', '', 'g')) AS gender, age, occupation FROM viewers
),
valid AS (
  SELECT * FROM v
  WHERE user_id IS NOT NULL AND gender IN ('M', 'F') AND age IN (1, 18, 25, 35, 45, 50, 56)
    AND occupation BETWEEN 0 AND 20
),
means AS (
  SELECT valid.gender, valid.age, r.movie_id, avg(r.rating) AS avg_rating, count(*) AS num_ratings
  FROM ratings r JOIN valid ON r.user_id = valid.user_id
  WHERE r.rating BETWEEN 1 AND 5 AND r.movie_id IN (SELECT movie_id FROM movies)
  GROUP BY valid.gender, valid.age, r.movie_id
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY gender, age
                                    ORDER BY avg_rating DESC, num_ratings DESC, movie_id) AS INTEGER) AS rank
  FROM means
)
SELECT ranked.gender, ranked.age, ranked.rank, ranked.movie_id, m.title, ranked.avg_rating, ranked.num_ratings
FROM ranked JOIN movies m ON ranked.movie_id = m.movie_id
WHERE ranked.rank <= 5
