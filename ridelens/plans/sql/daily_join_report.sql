-- Days kept, lost and doubled by the daily join.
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
r AS (SELECT DISTINCT CAST(starttime AS DATE) AS d FROM trips WHERE starttime IS NOT NULL),
w AS (SELECT obs_date AS d, count(*) AS c FROM station_weather WHERE obs_date IS NOT NULL GROUP BY 1)
SELECT (SELECT count(*) FROM r) AS ride_days,
       (SELECT count(*) FROM station_weather) AS weather_rows,
       (SELECT count(*) FROM w) AS weather_days,
       (SELECT count(*) FROM station_weather WHERE obs_date IS NULL) AS null_date_rows,
       (SELECT CAST(coalesce(sum(c), 0) AS BIGINT) FROM w JOIN r USING (d)) AS joined_rows,
       (SELECT count(*) FROM w JOIN r USING (d)) AS matched_days,
       (SELECT count(*) FROM r WHERE d NOT IN (SELECT d FROM w)) AS ride_only_days,
       (SELECT count(*) FROM w WHERE d NOT IN (SELECT d FROM r)) AS weather_only_days,
       (SELECT count(*) FROM w JOIN r USING (d) WHERE c > 1) AS doubled_days
