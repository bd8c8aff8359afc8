-- Daily rides with the mean weather of stations within 30 km of the centre.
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
daily AS (
  SELECT CAST(starttime AS DATE) AS ride_date, count(*) AS num_rides,
         CASE WHEN count(tripduration) > 0 THEN sign(sum(tripduration)) * CAST((abs(CAST(sum(tripduration) AS HUGEINT)) * 200 + count(tripduration) * 60) // (count(tripduration) * 120) AS DOUBLE) / 100 END AS avg_duration_min
  FROM trips WHERE starttime IS NOT NULL GROUP BY 1
),
c AS (SELECT avg(lat) AS lat, avg(lon) AS lon FROM stations WHERE usaf = '725030'),
near AS (SELECT DISTINCT s.usaf FROM stations AS s, c WHERE s.lat IS NOT NULL AND s.lon IS NOT NULL AND 2 * 6371.0088 * asin(least(1.0, sqrt(pow(sin((radians(c.lat) - radians(s.lat)) / 2), 2) + cos(radians(s.lat)) * cos(radians(c.lat)) * pow(sin((radians(c.lon) - radians(s.lon)) / 2), 2)))) <= 30),
w AS (SELECT stn, CASE WHEN regexp_full_match(year, '[0-9]+') AND regexp_full_match(mo, '[0-9]+') AND regexp_full_match(da, '[0-9]+') THEN CAST(try_strptime(year || '-' || mo || '-' || da, '%Y-%m-%d') AS DATE) END AS obs_date, CASE WHEN temp <> 9999.9 THEN temp END AS t, CASE WHEN prcp <> 99.99 THEN prcp END AS p
  FROM shards WHERE suffix BETWEEN '13' AND '18' AND stn IN (SELECT usaf FROM near)),
g AS (SELECT obs_date, count(DISTINCT stn) AS n_stations, avg(t) AS mean_temp_f, avg(p) AS mean_precip_in FROM w WHERE obs_date IS NOT NULL GROUP BY 1)
SELECT d.ride_date, d.num_rides, g.n_stations, g.mean_temp_f, g.mean_precip_in FROM daily AS d JOIN g ON d.ride_date = g.obs_date
