-- Rides per year with growth over the previous calendar year.
WITH y AS (SELECT CAST(year(CAST(starttime AS DATE)) AS BIGINT) AS year, count(*) AS num_rides, count(DISTINCT CAST(starttime AS DATE)) AS ride_days
  FROM trips WHERE starttime IS NOT NULL GROUP BY 1)
SELECT y.year, y.num_rides, y.ride_days, y.num_rides / p.num_rides - 1 AS growth
FROM y LEFT JOIN y AS p ON p.year = y.year - 1 ORDER BY 1
