-- Mean rides by rain on the day before and on the day.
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
daily AS (
  SELECT CAST(starttime AS DATE) AS ride_date, count(*) AS num_rides,
         CASE WHEN count(tripduration) > 0 THEN sign(sum(tripduration)) * CAST((abs(CAST(sum(tripduration) AS HUGEINT)) * 200 + count(tripduration) * 60) // (count(tripduration) * 120) AS DOUBLE) / 100 END AS avg_duration_min
  FROM trips WHERE starttime IS NOT NULL GROUP BY 1
),
rww AS (
  SELECT d.ride_date, dayname(d.ride_date) AS day_of_week, CAST(month(d.ride_date) AS BIGINT) AS month,
         d.avg_duration_min, d.num_rides, w.temp_f, w.max_temp_f, w.min_temp_f, w.wind_speed_knots, w.precip_in
  FROM daily d JOIN station_weather w ON d.ride_date = w.obs_date
),
d AS (SELECT ride_date, max(num_rides) AS num_rides, max(CASE WHEN precip_in <> 99.99 THEN precip_in END) AS p FROM rww GROUP BY 1),
t AS (SELECT * FROM d WHERE p IS NOT NULL)
SELECT y.p > 0 AS wet_yesterday, t.p > 0 AS wet_today, count(*) AS n_days, avg(t.num_rides) AS mean_rides
FROM t JOIN t AS y ON y.ride_date = t.ride_date - 1 GROUP BY 1, 2
