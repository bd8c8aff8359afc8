-- Station departures beside the day's weather.
WITH shards AS (
SELECT '12' AS suffix, * FROM gsod2012
  UNION ALL SELECT '13', * FROM gsod2013
  UNION ALL SELECT '14', * FROM gsod2014
  UNION ALL SELECT '15', * FROM gsod2015
  UNION ALL SELECT '16', * FROM gsod2016
  UNION ALL SELECT '17', * FROM gsod2017
  UNION ALL SELECT '18', * FROM gsod2018
  UNION ALL SELECT '19', * FROM gsod2019
),
station_weather AS (
  SELECT CAST(strptime(year || '-' || mo || '-' || da, '%Y-%m-%d') AS DATE) AS obs_date, temp AS temp_f, min AS min_temp_f, max AS max_temp_f,
         wdsp AS wind_speed_knots, prcp AS precip_in
  FROM shards WHERE stn = '725030' AND suffix BETWEEN '13' AND '18'
),
sdd AS (SELECT start_station_id, CAST(starttime AS DATE) AS ride_date, count(*) AS departures, CASE WHEN count(tripduration) > 0 THEN sign(sum(tripduration)) * CAST((abs(CAST(sum(tripduration) AS HUGEINT)) * 200 + count(tripduration) * 60) // (count(tripduration) * 120) AS DOUBLE) / 100 END AS avg_duration_min
  FROM trips WHERE starttime IS NOT NULL AND start_station_id IS NOT NULL GROUP BY 1, 2)
SELECT s.start_station_id, s.ride_date, s.departures, w.temp_f, w.precip_in FROM sdd AS s JOIN station_weather AS w ON s.ride_date = w.obs_date
