-- Trips per whole minute of duration with an overflow bucket.
WITH b AS (SELECT CASE WHEN tripduration < 0 THEN -1 WHEN tripduration >= 7200 THEN 120 ELSE tripduration // 60 END AS minute_bucket
  FROM trips WHERE tripduration IS NOT NULL)
SELECT CAST(minute_bucket AS BIGINT) AS minute_bucket, count(*) AS num_trips, count(*) / sum(count(*)) OVER () AS share
FROM b GROUP BY 1 ORDER BY 1
