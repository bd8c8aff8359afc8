-- First and last ride date, ride days, span and missing days.
WITH d AS (SELECT DISTINCT CAST(starttime AS DATE) AS ride_date FROM trips WHERE starttime IS NOT NULL)
SELECT min(ride_date) AS first_ride_date, max(ride_date) AS last_ride_date, count(*) AS n_days,
       CAST(max(ride_date) - min(ride_date) + 1 AS BIGINT) AS span_days,
       CAST(max(ride_date) - min(ride_date) + 1 AS BIGINT) - count(*) AS missing_days
FROM d
