-- Runs of 24 or more clock hours without a departure or arrival between two hours in use of a station.
WITH used AS (
  SELECT start_station_id AS station_id, date_trunc('hour', starttime) AS used FROM trips WHERE starttime IS NOT NULL
  UNION SELECT end_station_id, date_trunc('hour', stoptime) FROM trips WHERE starttime IS NOT NULL
),
following AS (
  SELECT station_id, used, lead(used) OVER (PARTITION BY station_id ORDER BY used) AS idle_until
  FROM used WHERE station_id IS NOT NULL AND used IS NOT NULL
)
SELECT station_id, used + INTERVAL 1 HOUR AS idle_from, idle_until, date_diff('hour', used, idle_until) - 1 AS idle_hours
FROM following WHERE date_diff('hour', used, idle_until) > 24
