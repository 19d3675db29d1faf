-- Late arrivals per UTC day of arrival.
WITH r AS (
  SELECT DATE '1970-01-01' + CAST(floor(floor(epoch(received_at)) / 86400) AS INTEGER) AS arrival_day,
         CAST(floor(epoch(received_at)) AS BIGINT) - rated_at AS delay
  FROM ratings
  WHERE rated_at >= 946684800 AND rated_at < 1893456000
)
SELECT arrival_day, count(*) AS num_rows, count(*) FILTER (WHERE delay > 86400) AS late_rows,
       max(delay) AS max_delay_seconds
FROM r
GROUP BY arrival_day
