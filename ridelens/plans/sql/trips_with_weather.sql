-- Every started trip with its date's weather at one station, missing codes left out of the means.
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
weather AS (
  SELECT CAST(strptime(year || '-' || mo || '-' || da, '%Y-%m-%d') AS DATE) AS ride_date,
         avg(CASE WHEN temp <> 9999.9 THEN temp END) AS temp_f, avg(CASE WHEN max <> 9999.9 THEN max END) AS max_temp_f,
         avg(CASE WHEN min <> 9999.9 THEN min END) AS min_temp_f,
         avg(CASE WHEN TRY_CAST(trim(wdsp) AS DOUBLE) <> 999.9 THEN TRY_CAST(trim(wdsp) AS DOUBLE) END) AS wind_speed_knots,
         avg(CASE WHEN prcp <> 99.99 THEN prcp END) AS precip_in
  FROM shards WHERE stn = '725030' AND suffix BETWEEN '13' AND '18' GROUP BY 1
)
SELECT CAST(t.starttime AS DATE) AS ride_date, t.*, w.temp_f, w.max_temp_f, w.min_temp_f, w.wind_speed_knots, w.precip_in
FROM trips t LEFT JOIN weather w ON CAST(t.starttime AS DATE) = w.ride_date WHERE t.starttime IS NOT NULL
