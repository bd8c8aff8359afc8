-- Trips with a start time.
SELECT * FROM trips WHERE starttime IS NOT NULL
