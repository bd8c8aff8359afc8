-- Per station and calendar month: mean measures and mean monthly precipitation.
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
n AS (SELECT stn, CASE WHEN regexp_full_match(year, '[0-9]+') AND regexp_full_match(mo, '[0-9]+') AND regexp_full_match(da, '[0-9]+') THEN CAST(try_strptime(year || '-' || mo || '-' || da, '%Y-%m-%d') AS DATE) END AS obs_date, CASE WHEN temp <> 9999.9 THEN temp END AS temp_f, CASE WHEN max <> 9999.9 THEN max END AS max_temp_f, CASE WHEN min <> 9999.9 THEN min END AS min_temp_f,
  CASE WHEN TRY_CAST(trim(wdsp) AS DOUBLE) <> 999.9 THEN TRY_CAST(trim(wdsp) AS DOUBLE) END AS wind_speed_knots, CASE WHEN prcp <> 99.99 THEN prcp END AS precip_in FROM shards WHERE suffix BETWEEN '13' AND '18')
SELECT stn, CAST(month(obs_date) AS BIGINT) AS month, count(*) AS n_days, avg(temp_f) AS mean_temp_f, avg(max_temp_f) AS mean_max_f,
       avg(min_temp_f) AS mean_min_f, avg(wind_speed_knots) AS mean_wind_knots,
       CASE WHEN count(precip_in) > 0 THEN sum(precip_in) / count(DISTINCT year(obs_date)) END AS total_precip_in
FROM n WHERE obs_date IS NOT NULL GROUP BY 1, 2
