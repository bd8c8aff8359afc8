-- Daily rides and mean minutes per recorded gender.
SELECT CAST(starttime AS DATE) AS ride_date,
       CASE WHEN gender IS NULL OR lower(trim(gender)) IN ('', 'unknown') THEN 'unknown' ELSE trim(gender) END AS gender,
       count(*) AS num_rides, CASE WHEN count(tripduration) > 0 THEN sign(sum(tripduration)) * CAST((abs(CAST(sum(tripduration) AS HUGEINT)) * 200 + count(tripduration) * 60) // (count(tripduration) * 120) AS DOUBLE) / 100 END AS avg_duration_min
FROM trips WHERE starttime IS NOT NULL GROUP BY 1, 2
