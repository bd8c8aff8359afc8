-- Hour and minute of each trip's start and stop.
SELECT starttime, stoptime, CAST(hour(starttime) AS BIGINT) AS start_hour, CAST(minute(starttime) AS BIGINT) AS start_minute,
       CAST(hour(stoptime) AS BIGINT) AS stop_hour, CAST(minute(stoptime) AS BIGINT) AS stop_minute
FROM trips
