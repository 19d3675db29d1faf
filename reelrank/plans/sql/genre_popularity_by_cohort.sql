-- Liked ratings and distinct likers per (gender, age) cohort and genre element.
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
)
SELECT valid.gender, valid.age, g.genre, count(*) AS liked_ratings, count(DISTINCT r.user_id) AS num_viewers
FROM ratings r JOIN valid ON r.user_id = valid.user_id JOIN g ON r.movie_id = g.movie_id
WHERE r.rating IN (4, 5)
GROUP BY valid.gender, valid.age, g.genre
