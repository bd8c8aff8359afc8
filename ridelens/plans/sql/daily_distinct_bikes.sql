-- Rides, distinct bikes and rides per bike per day.
WITH d AS (SELECT CAST(starttime AS DATE) AS ride_date, count(*) AS num_rides, count(DISTINCT bikeid) AS distinct_bikes FROM trips WHERE starttime IS NOT NULL GROUP BY 1)
SELECT *, CASE WHEN distinct_bikes > 0 THEN num_rides / distinct_bikes END AS rides_per_bike FROM d
