-- Trailing seven-day sums and means of daily rides.
WITH rpd AS (SELECT CAST(starttime AS DATE) AS ride_date, count(*) AS num_rides FROM trips WHERE starttime IS NOT NULL GROUP BY 1)
SELECT a.ride_date, a.num_rides, CAST(sum(b.num_rides) AS BIGINT) AS rides_7d, count(*) AS days_7d,
       CAST(sum(b.num_rides) AS DOUBLE) / 7 AS mean_7d
FROM rpd AS a JOIN rpd AS b ON b.ride_date BETWEEN a.ride_date - 6 AND a.ride_date
GROUP BY a.ride_date, a.num_rides ORDER BY 1
