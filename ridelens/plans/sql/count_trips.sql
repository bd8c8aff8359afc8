-- Trips that have a duration.
SELECT count(tripduration) AS "TRIP" FROM trips
