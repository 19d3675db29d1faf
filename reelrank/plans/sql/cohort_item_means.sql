-- Mean rating and count per (gender, age) cohort of valid viewers and catalogued movie.
WITH v AS (
  SELECT user_id, upper(regexp_replace(gender, '^\s+|\s+$', '', 'g')) AS gender, age, occupation FROM viewers
),
valid AS (
  SELECT * FROM v
  WHERE user_id IS NOT NULL AND gender IN ('M', 'F') AND age IN (1, 18, 25, 35, 45, 50, 56)
    AND occupation BETWEEN 0 AND 20
)
SELECT valid.gender, valid.age, r.movie_id, avg(r.rating) AS avg_rating, count(*) AS num_ratings
FROM ratings r JOIN valid ON r.user_id = valid.user_id
WHERE r.rating BETWEEN 1 AND 5 AND r.movie_id IN (SELECT movie_id FROM movies)
GROUP BY valid.gender, valid.age, r.movie_id
