-- Rides and distinct start stations per clock hour.
SELECT date_trunc('hour', starttime) AS hour_start, count(*) AS num_rides, count(DISTINCT start_station_id) AS active_stations
FROM trips WHERE starttime IS NOT NULL GROUP BY 1
