-- Start date of each trip.
SELECT starttime, CAST(starttime AS DATE) AS ride_date FROM trips
