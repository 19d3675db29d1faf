-- The latest valid rating per pair among the stored table and the valid lines of the drop.
WITH cleaned AS (
  SELECT file_name, line_no,
         regexp_replace(CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END,
                        '^[ \t\r]+|[ \t\r]+$', '', 'g') AS c
  FROM rating_lines
),
parts AS (SELECT file_name, line_no, string_split(c, '::') AS p FROM cleaned),
typed AS (
  SELECT file_name, line_no,
         TRY_CAST(p[1] AS BIGINT) AS user_id, TRY_CAST(p[2] AS BIGINT) AS movie_id,
         TRY_CAST(p[3] AS INTEGER) AS rating, TRY_CAST(p[4] AS BIGINT) AS rated_at
  FROM parts
  WHERE len(p) = 4 AND list_bool_and(list_transform(p, lambda x: regexp_full_match(x, '[0-9]+')))
),
drop_rows AS (
  SELECT user_id, movie_id, rating, rated_at, 1 AS from_drop, file_name, line_no, NULL::TIMESTAMPTZ AS received_at
  FROM typed
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 1 AND 5
    AND rated_at >= 946684800 AND rated_at < 1893456000
),
table_rows AS (
  SELECT user_id, movie_id, rating, rated_at, 0 AS from_drop, NULL::VARCHAR AS file_name, NULL::BIGINT AS line_no,
         received_at
  FROM ratings
  WHERE rating BETWEEN 1 AND 5 AND rated_at >= 946684800 AND rated_at < 1893456000
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
            ORDER BY rated_at DESC, from_drop DESC, file_name DESC NULLS LAST, line_no DESC NULLS LAST,
                     received_at DESC NULLS LAST, rating DESC) AS rn
  FROM (SELECT * FROM drop_rows UNION ALL SELECT * FROM table_rows)
)
SELECT user_id, movie_id, rating, to_timestamp(rated_at) AS rated_at,
       CASE WHEN from_drop = 1 THEN 'drop' ELSE 'table' END AS source
FROM ranked WHERE rn = 1
