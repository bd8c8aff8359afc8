-- Reported days per station and year against the days in the year.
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
d AS (SELECT DISTINCT stn, CASE WHEN regexp_full_match(year, '[0-9]+') AND regexp_full_match(mo, '[0-9]+') AND regexp_full_match(da, '[0-9]+') THEN CAST(try_strptime(year || '-' || mo || '-' || da, '%Y-%m-%d') AS DATE) END AS obs_date FROM shards),
g AS (SELECT stn, CAST(year(obs_date) AS BIGINT) AS year, count(*) AS days_reported FROM d WHERE obs_date IS NOT NULL GROUP BY 1, 2),
n AS (SELECT usaf, min(name) AS station_name FROM stations WHERE name IS NOT NULL GROUP BY 1),
y AS (SELECT *, CAST(CASE WHEN (year % 4 = 0 AND year % 100 <> 0) OR year % 400 = 0 THEN 366 ELSE 365 END AS BIGINT) AS days_in_year FROM g)
SELECT y.stn, y.year, n.station_name, y.days_reported, y.days_in_year, y.days_reported / y.days_in_year AS coverage
FROM y LEFT JOIN n ON n.usaf = y.stn
