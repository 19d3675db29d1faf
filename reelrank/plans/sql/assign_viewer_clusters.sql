-- Nearest of five stand-in centroids (the first five valid viewers) for every valid viewer.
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
d AS (
  SELECT f.user_id, c.cohort,
         list_sum(list_transform(list_zip(f.features, c.center), lambda p: (p[1] - p[2]) * (p[1] - p[2]))) AS d2
  FROM f, c
)
SELECT user_id, arg_min(cohort, (d2, cohort)) AS cohort, sqrt(min(d2)) AS distance
FROM d
GROUP BY user_id
