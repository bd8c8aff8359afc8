-- Ride days far from the mean of their month and weekday.
WITH rpd AS (SELECT CAST(starttime AS DATE) AS ride_date, count(*) AS num_rides FROM trips WHERE starttime IS NOT NULL GROUP BY 1),
s AS (SELECT *, avg(num_rides) OVER g AS expected, stddev_samp(num_rides) OVER g AS sd, count(*) OVER g AS k FROM rpd
  WINDOW g AS (PARTITION BY month(ride_date), dayofweek(ride_date)))
SELECT ride_date, num_rides, expected, (num_rides - expected) / sd AS z FROM s
WHERE k >= 3 AND sd > 0 AND abs((num_rides - expected) / sd) > 3 ORDER BY 1
