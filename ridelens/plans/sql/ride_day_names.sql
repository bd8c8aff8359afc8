-- Ride dates with their weekday names.
WITH rpd AS (SELECT CAST(starttime AS DATE) AS ride_date, count(*) AS num_rides FROM trips WHERE starttime IS NOT NULL GROUP BY 1)
SELECT ride_date, dayname(ride_date) AS day_of_week FROM rpd
