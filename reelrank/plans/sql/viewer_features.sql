-- The 22-wide feature array of each valid viewer: age, gender one-hot, occupation one-hot.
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
)
SELECT user_id,
       list_concat([CAST(age AS DOUBLE), CASE WHEN gi.idx = 0 THEN 1.0 ELSE 0.0 END::DOUBLE],
                   list_transform(range(20), lambda k: CASE WHEN occupation = k THEN 1.0 ELSE 0.0 END::DOUBLE))
         AS features
FROM valid JOIN gi USING (gender)
