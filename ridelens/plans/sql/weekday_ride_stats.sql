-- Mean rides per ride day by weekday.
WITH rpd AS (SELECT CAST(starttime AS DATE) AS ride_date, count(*) AS num_rides FROM trips WHERE starttime IS NOT NULL GROUP BY 1)
SELECT dayname(ride_date) AS day_of_week, count(*) AS ride_days, CAST(sum(num_rides) AS BIGINT) AS total_rides,
       sum(num_rides) / count(*) AS mean_daily_rides
FROM rpd GROUP BY 1
