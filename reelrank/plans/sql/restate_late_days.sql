-- Daily activity, stored and dropped ratings together, of the days that the drop reaches more than a day late.
WITH cleaned AS (
  SELECT file_name, line_no,
         regexp_replace(CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END,
                        '^[ \t\r]+|[ \t\r]+$', '', 'g') AS c
  FROM rating_lines
),
parts AS (
  SELECT file_name, line_no, string_split(c, '::') AS p FROM cleaned
),
typed AS (
  SELECT file_name, line_no,
         TRY_CAST(p[1] AS BIGINT) AS user_id, TRY_CAST(p[2] AS BIGINT) AS movie_id,
         TRY_CAST(p[3] AS INTEGER) AS rating, TRY_CAST(p[4] AS BIGINT) AS rated_at
  FROM parts
  WHERE len(p) = 4 AND list_bool_and(list_transform(p, lambda x: regexp_full_match(x, '[0-9]+')))
),
valid AS (
  SELECT file_name, line_no, user_id, movie_id, rating, rated_at
  FROM typed
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 1 AND 5
    AND rated_at >= 946684800 AND rated_at < 1893456000
),
late AS (
  SELECT rated_at // 86400 AS day, count(*) AS late_lines, max(delay) AS max_delay_seconds
  FROM (
    SELECT rated_at, CAST(floor(epoch(received_at)) AS BIGINT) - rated_at AS delay
    FROM valid JOIN (SELECT file_name, min(received_at) AS received_at FROM file_arrivals GROUP BY 1) USING (file_name)
  )
  WHERE delay > 86400
  GROUP BY 1
),
rated AS (
  SELECT user_id, movie_id, rating, rated_at // 86400 AS day, 1 AS stored FROM ratings
  WHERE rating BETWEEN 1 AND 5 AND rated_at >= 946684800 AND rated_at < 1893456000
  UNION ALL
  SELECT user_id, movie_id, rating, rated_at // 86400, 0 FROM valid
)
SELECT DATE '1970-01-01' + CAST(day AS INTEGER) AS day, late_lines, max_delay_seconds,
       CAST(sum(stored) AS BIGINT) AS old_num_ratings, count(*) AS num_ratings,
       count(DISTINCT user_id) AS num_viewers, count(DISTINCT movie_id) AS num_movies, avg(rating) AS mean_rating
FROM rated JOIN late USING (day)
GROUP BY day, late_lines, max_delay_seconds
