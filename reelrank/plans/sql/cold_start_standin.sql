-- Cold-start lists: each valid sign-up gets the five best-rated movies of its nearest stand-in cohort.
WITH v AS (
  SELECT user_id, upper(regexp_replace(gender, '^\s+|\s+$', '', 'g')) AS gender, age, occupation FROM viewers
),
valid AS (
  SELECT * FROM v
  WHERE user_id IS NOT NULL AND gender IN ('M', 'F') AND age IN (1, 18, 25, 35, 45, 50, 56)
    AND occupation BETWEEN 0 AND 20
),
gi AS (
  SELECT gender, row_number() OVER (ORDER BY count(*) DESC, gender) - 1 AS idx FROM valid GROUP BY gender
),
f AS (
  SELECT user_id,
         list_concat([CAST(age AS DOUBLE), CASE WHEN gi.idx = 0 THEN 1.0 ELSE 0.0 END::DOUBLE],
                     list_transform(range(20), lambda k: CASE WHEN occupation = k THEN 1.0 ELSE 0.0 END::DOUBLE))
           AS features
  FROM valid JOIN gi USING (gender)
),
c AS (
  SELECT CAST(row_number() OVER (ORDER BY user_id) - 1 AS INTEGER) AS cohort, features AS center
  FROM (SELECT * FROM f ORDER BY user_id LIMIT 5)
),
members AS (
  SELECT user_id, cohort FROM (
    SELECT f.user_id, c.cohort,
           row_number() OVER (PARTITION BY f.user_id ORDER BY
             list_sum(list_transform(list_zip(f.features, c.center), lambda p: (p[1] - p[2]) * (p[1] - p[2]))), c.cohort) AS rn
    FROM f, c
  ) WHERE rn = 1
),
lists AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY cohort ORDER BY avg_rating DESC, num_ratings DESC, movie_id)
                 AS INTEGER) AS rank
  FROM (
    SELECT members.cohort, r.movie_id, avg(r.rating) AS avg_rating, count(*) AS num_ratings
    FROM ratings r JOIN members ON r.user_id = members.user_id
    WHERE r.rating BETWEEN 1 AND 5 AND r.movie_id IN (SELECT movie_id FROM movies)
    GROUP BY members.cohort, r.movie_id
  )
),
s AS (
  SELECT request_id, upper(regexp_replace(gender, '^\s+|\s+$', '', 'g')) AS gender, age, occupation FROM signups
),
sf AS (
  SELECT s.request_id,
         list_concat([CAST(s.age AS DOUBLE), CASE WHEN gi.idx = 0 THEN 1.0 ELSE 0.0 END::DOUBLE],
                     list_transform(range(20), lambda k: CASE WHEN s.occupation = k THEN 1.0 ELSE 0.0 END::DOUBLE))
           AS features
  FROM s LEFT JOIN gi ON s.gender = gi.gender
  WHERE s.request_id IS NOT NULL AND s.gender IN ('M', 'F') AND s.age IN (1, 18, 25, 35, 45, 50, 56)
    AND s.occupation BETWEEN 0 AND 20
),
assigned AS (
  SELECT request_id, cohort FROM (
    SELECT sf.request_id, c.cohort,
           row_number() OVER (PARTITION BY sf.request_id ORDER BY
             list_sum(list_transform(list_zip(sf.features, c.center), lambda p: (p[1] - p[2]) * (p[1] - p[2]))), c.cohort) AS rn
    FROM sf, c
  ) WHERE rn = 1
)
SELECT a.request_id, a.cohort, l.rank, l.movie_id, m.title, l.avg_rating, l.num_ratings
FROM assigned a JOIN lists l ON a.cohort = l.cohort JOIN movies m ON l.movie_id = m.movie_id
WHERE l.rank <= 5
