-- Departures that none followed at their station for 24 hours.
WITH gaps AS (
  SELECT start_station_id AS station_id, starttime AS last_departure, lead(starttime) OVER (PARTITION BY start_station_id ORDER BY starttime) AS resumed_at
  FROM (SELECT DISTINCT start_station_id, starttime FROM trips WHERE starttime IS NOT NULL AND start_station_id IS NOT NULL)
)
SELECT station_id, last_departure, last_departure + INTERVAL 24 HOUR AS alert_at, resumed_at
FROM gaps WHERE coalesce(resumed_at, (SELECT max(starttime) FROM trips)) >= last_departure + INTERVAL 24 HOUR
