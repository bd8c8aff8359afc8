-- Daily rides and mean minutes per rider type.
SELECT CAST(starttime AS DATE) AS ride_date,
       CASE WHEN trim(usertype) IS NULL OR trim(usertype) = '' THEN 'unknown' ELSE trim(usertype) END AS usertype,
       count(*) AS num_rides, CASE WHEN count(tripduration) > 0 THEN sign(sum(tripduration)) * CAST((abs(CAST(sum(tripduration) AS HUGEINT)) * 200 + count(tripduration) * 60) // (count(tripduration) * 120) AS DOUBLE) / 100 END AS avg_duration_min
FROM trips WHERE starttime IS NOT NULL GROUP BY 1, 2
