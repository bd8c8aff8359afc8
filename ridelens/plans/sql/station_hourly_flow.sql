-- Departures by start hour and arrivals by stop hour per station.
WITH e AS (
  SELECT start_station_id AS station_id, date_trunc('hour', starttime) AS hour_start, 1 AS dep, 0 AS arr FROM trips WHERE starttime IS NOT NULL
  UNION ALL SELECT end_station_id, date_trunc('hour', stoptime), 0, 1 FROM trips WHERE starttime IS NOT NULL
)
SELECT station_id, hour_start, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       CAST(sum(arr) - sum(dep) AS BIGINT) AS net_flow
FROM e WHERE station_id IS NOT NULL AND hour_start IS NOT NULL GROUP BY 1, 2
