-- Daily rides and mean minutes grouped by date, weekday and month.
SELECT CAST(starttime AS DATE) AS ride_date, dayname(CAST(starttime AS DATE)) AS day_of_week, CAST(month(starttime) AS BIGINT) AS month,
       count(*) AS num_rides, CASE WHEN count(tripduration) > 0 THEN sign(sum(tripduration)) * CAST((abs(CAST(sum(tripduration) AS HUGEINT)) * 200 + count(tripduration) * 60) // (count(tripduration) * 120) AS DOUBLE) / 100 END AS avg_duration_min
FROM trips WHERE starttime IS NOT NULL GROUP BY 1, 2, 3
