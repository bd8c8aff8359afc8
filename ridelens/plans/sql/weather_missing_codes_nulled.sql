-- Daily weather in range with missing-value codes as NULL.
WITH shards AS (
SELECT '12' AS suffix, * FROM gsod2012
  UNION ALL SELECT '13', * FROM gsod2013
  UNION ALL SELECT '14', * FROM gsod2014
  UNION ALL SELECT '15', * FROM gsod2015
  UNION ALL SELECT '16', * FROM gsod2016
  UNION ALL SELECT '17', * FROM gsod2017
  UNION ALL SELECT '18', * FROM gsod2018
  UNION ALL SELECT '19', * FROM gsod2019
)
SELECT stn, year, mo, da, CASE WHEN temp <> 9999.9 THEN temp END AS temp_f, CASE WHEN max <> 9999.9 THEN max END AS max_temp_f, CASE WHEN min <> 9999.9 THEN min END AS min_temp_f,
  CASE WHEN TRY_CAST(trim(wdsp) AS DOUBLE) <> 999.9 THEN TRY_CAST(trim(wdsp) AS DOUBLE) END AS wind_speed_knots, CASE WHEN prcp <> 99.99 THEN prcp END AS precip_in
FROM shards WHERE suffix BETWEEN '13' AND '18'
