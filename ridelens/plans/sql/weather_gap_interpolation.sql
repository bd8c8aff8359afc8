-- The station's daily temperature with missing days filled linearly.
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
o AS (SELECT obs_date, avg(CASE WHEN temp_f <> 9999.9 THEN temp_f END) AS t FROM station_weather WHERE obs_date IS NOT NULL GROUP BY 1
  HAVING avg(CASE WHEN temp_f <> 9999.9 THEN temp_f END) IS NOT NULL),
s AS (SELECT CAST(unnest(generate_series(CAST(min(obs_date) AS TIMESTAMP), CAST(max(obs_date) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS obs_date FROM o),
j AS (SELECT s.obs_date, o.t, CAST(s.obs_date - DATE '1970-01-01' AS DOUBLE) AS d FROM s LEFT JOIN o USING (obs_date)),
f AS (SELECT obs_date, t, d,
  last_value(t IGNORE NULLS) OVER (ORDER BY obs_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS t0,
  last_value(CASE WHEN t IS NOT NULL THEN d END IGNORE NULLS) OVER (ORDER BY obs_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS d0,
  first_value(t IGNORE NULLS) OVER (ORDER BY obs_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS t1,
  first_value(CASE WHEN t IS NOT NULL THEN d END IGNORE NULLS) OVER (ORDER BY obs_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS d1
  FROM j)
SELECT obs_date, coalesce(t, t0 + (t1 - t0) * (d - d0) / (d1 - d0)) AS temp_f, t IS NULL AS filled FROM f ORDER BY 1
