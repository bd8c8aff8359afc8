-- Pearson correlation of daily rides with each weather measure.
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
m AS (SELECT 'temp_f' AS measure, CAST(num_rides AS DOUBLE) AS y, CASE WHEN temp_f <> 9999.9 THEN temp_f END AS x FROM rww
  UNION ALL SELECT 'max_temp_f' AS measure, CAST(num_rides AS DOUBLE) AS y, CASE WHEN max_temp_f <> 9999.9 THEN max_temp_f END AS x FROM rww
  UNION ALL SELECT 'min_temp_f' AS measure, CAST(num_rides AS DOUBLE) AS y, CASE WHEN min_temp_f <> 9999.9 THEN min_temp_f END AS x FROM rww
  UNION ALL SELECT 'wind_speed_knots' AS measure, CAST(num_rides AS DOUBLE) AS y, CASE WHEN TRY_CAST(trim(wind_speed_knots) AS DOUBLE) <> 999.9 THEN TRY_CAST(trim(wind_speed_knots) AS DOUBLE) END AS x FROM rww
  UNION ALL SELECT 'precip_in' AS measure, CAST(num_rides AS DOUBLE) AS y, CASE WHEN precip_in <> 99.99 THEN precip_in END AS x FROM rww),
s AS (SELECT measure, count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS n, corr(y, x) AS r, var_samp(x) AS vx, var_samp(y) AS vy
  FROM m WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY 1),
names AS (SELECT * FROM (VALUES ('temp_f'), ('max_temp_f'), ('min_temp_f'), ('wind_speed_knots'), ('precip_in')) AS v(measure))
SELECT names.measure, coalesce(s.n, 0) AS n, CASE WHEN s.n >= 2 AND s.vx > 0 AND s.vy > 0 THEN s.r END AS pearson_r
FROM names LEFT JOIN s USING (measure)
