-- Station weather dates without rides.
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
rpd AS (SELECT CAST(starttime AS DATE) AS ride_date, count(*) AS num_rides FROM trips WHERE starttime IS NOT NULL GROUP BY 1),
span AS (SELECT min(ride_date) AS lo, max(ride_date) AS hi FROM rpd)
SELECT DISTINCT w.obs_date, coalesce(w.obs_date BETWEEN span.lo AND span.hi, false) AS inside_ride_span
FROM station_weather AS w, span
WHERE w.obs_date IS NOT NULL AND w.obs_date NOT IN (SELECT ride_date FROM rpd)
ORDER BY 1
