-- Station-days with more than one row.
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
d AS (SELECT stn, wban, year, mo, da, temp, count_temp, dewp, slp, visib, wdsp, mxpspd, gust, max, flag_max, min, flag_min, prcp, flag_prcp, sndp, fog, rain_drizzle, snow_ice_pellets, thunder, CASE WHEN regexp_full_match(year, '[0-9]+') AND regexp_full_match(mo, '[0-9]+') AND regexp_full_match(da, '[0-9]+') THEN CAST(try_strptime(year || '-' || mo || '-' || da, '%Y-%m-%d') AS DATE) END AS obs_date FROM shards),
g AS (SELECT stn, wban, year, mo, da, temp, count_temp, dewp, slp, visib, wdsp, mxpspd, gust, max, flag_max, min, flag_min, prcp, flag_prcp, sndp, fog, rain_drizzle, snow_ice_pellets, thunder, obs_date, count(*) AS copies FROM d WHERE obs_date IS NOT NULL GROUP BY ALL)
SELECT stn, obs_date, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_distinct FROM g GROUP BY stn, obs_date HAVING sum(copies) > 1
