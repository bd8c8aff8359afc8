-- Start month of each trip.
SELECT starttime, CAST(month(starttime) AS BIGINT) AS month FROM trips
