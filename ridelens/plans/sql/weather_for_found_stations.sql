-- Daily weather of every station the name search finds.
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
SELECT stn, CASE WHEN regexp_full_match(year, '[0-9]+') AND regexp_full_match(mo, '[0-9]+') AND regexp_full_match(da, '[0-9]+') THEN CAST(try_strptime(year || '-' || mo || '-' || da, '%Y-%m-%d') AS DATE) END AS obs_date,
       temp AS temp_f, min AS min_temp_f, max AS max_temp_f, wdsp AS wind_speed_knots, prcp AS precip_in
FROM shards WHERE suffix BETWEEN '13' AND '18' AND stn IN (SELECT usaf FROM stations WHERE contains(name, 'LA GUARDIA'))
ORDER BY stn NULLS LAST, obs_date NULLS LAST
