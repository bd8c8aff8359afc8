-- Departures, arrivals and net flow per station and day.
WITH e AS (SELECT start_station_id AS station_id, CAST(starttime AS DATE) AS ride_date, 1 AS dep, 0 AS arr FROM trips WHERE starttime IS NOT NULL
  UNION ALL SELECT end_station_id, CAST(starttime AS DATE), 0, 1 FROM trips WHERE starttime IS NOT NULL)
SELECT station_id, ride_date, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       CAST(sum(arr) - sum(dep) AS BIGINT) AS net_flow
FROM e WHERE station_id IS NOT NULL GROUP BY 1, 2
