-- Mean straight-line distance and speed per day.
WITH t AS (SELECT CAST(starttime AS DATE) AS ride_date, tripduration, 2 * 6371.0088 * asin(least(1.0, sqrt(pow(sin((radians(end_station_latitude) - radians(start_station_latitude)) / 2), 2) + cos(radians(start_station_latitude)) * cos(radians(end_station_latitude)) * pow(sin((radians(end_station_longitude) - radians(start_station_longitude)) / 2), 2)))) AS km FROM trips
  WHERE starttime IS NOT NULL AND start_station_latitude IS NOT NULL AND start_station_longitude IS NOT NULL
    AND end_station_latitude IS NOT NULL AND end_station_longitude IS NOT NULL AND start_station_id <> end_station_id)
SELECT ride_date, count(*) AS n_trips, avg(km) AS mean_km, avg(CASE WHEN tripduration > 0 THEN km / (tripduration / 3600.0) END) AS mean_kmh
FROM t GROUP BY 1
