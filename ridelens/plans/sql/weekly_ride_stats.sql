-- Rides, ride days and mean minutes per ISO week.
SELECT CAST(isoyear(d) AS BIGINT) AS iso_year, CAST(week(d) AS BIGINT) AS iso_week, count(*) AS num_rides, count(DISTINCT d) AS ride_days,
       CASE WHEN count(tripduration) > 0 THEN sign(sum(tripduration)) * CAST((abs(CAST(sum(tripduration) AS HUGEINT)) * 200 + count(tripduration) * 60) // (count(tripduration) * 120) AS DOUBLE) / 100 END AS avg_duration_min
FROM (SELECT CAST(starttime AS DATE) AS d, tripduration FROM trips WHERE starttime IS NOT NULL)
GROUP BY 1, 2 ORDER BY 1, 2
