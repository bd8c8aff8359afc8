-- Each wet ride day against dry ride days 7, 14 or 21 days before or after it.
WITH rides AS (SELECT CAST(starttime AS DATE) AS ride_date, count(*) AS num_rides FROM trips WHERE starttime IS NOT NULL GROUP BY 1),
shards AS (
  SELECT * FROM gsod2013 UNION ALL SELECT * FROM gsod2014 UNION ALL SELECT * FROM gsod2015
  UNION ALL SELECT * FROM gsod2016 UNION ALL SELECT * FROM gsod2017 UNION ALL SELECT * FROM gsod2018
),
rain AS (
  SELECT CAST(strptime(year || '-' || mo || '-' || da, '%Y-%m-%d') AS DATE) AS ride_date, avg(nullif(prcp, 99.99)) AS precip_in
  FROM shards WHERE stn = '725030' GROUP BY 1
),
days AS (SELECT * FROM rides JOIN rain USING (ride_date))
SELECT w.ride_date, w.precip_in, w.num_rides, count(*) AS n_dry, avg(d.num_rides) AS dry_mean, w.num_rides / avg(d.num_rides) - 1 AS effect
FROM days w JOIN days d ON abs(w.ride_date - d.ride_date) IN (7, 14, 21)
WHERE w.precip_in > 0 AND d.precip_in = 0
GROUP BY w.ride_date, w.precip_in, w.num_rides ORDER BY w.ride_date
