-- Departures by station, rider type and month with all subtotals.
WITH rides AS (
  SELECT start_station_id, coalesce(nullif(trim(usertype, ' '), ''), 'unknown') AS usertype,
         CAST(date_trunc('month', starttime) AS DATE) AS month, tripduration AS d
  FROM trips WHERE starttime IS NOT NULL
),
sums AS (
  SELECT concat_ws('+', CASE WHEN grouping(start_station_id) = 0 THEN 'station' END,
                   CASE WHEN grouping(usertype) = 0 THEN 'usertype' END, CASE WHEN grouping(month) = 0 THEN 'month' END) AS names,
         start_station_id, usertype, month, count(*) AS departures, sum(d) AS s, count(d) AS n
  FROM rides GROUP BY CUBE (start_station_id, usertype, month)
)
SELECT CASE WHEN names = '' THEN 'total' ELSE names END AS level, start_station_id, usertype, month, departures,
       CASE WHEN n > 0 THEN sign(s) * CAST((abs(CAST(s AS HUGEINT)) * 200 + n * 60) // (n * 120) AS DOUBLE) / 100 END AS avg_duration_min
FROM sums WHERE departures > 0
