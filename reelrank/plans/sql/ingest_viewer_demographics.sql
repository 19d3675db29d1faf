-- Valid viewers with the normalised gender.
WITH v AS (
  SELECT *, upper(regexp_replace(gender, '^\s+|\s+$', '', 'g')) AS g FROM viewers
)
SELECT user_id, g AS gender, age, occupation, zip_code
FROM v
WHERE user_id IS NOT NULL AND g IN ('M', 'F') AND age IN (1, 18, 25, 35, 45, 50, 56)
  AND occupation BETWEEN 0 AND 20
