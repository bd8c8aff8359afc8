-- Rides and mean minutes per rider age band.
SELECT CASE WHEN birth_year IS NULL OR age < 16 OR age > 90 THEN 'unknown'
            ELSE CAST(CAST(floor(age / 10) * 10 AS BIGINT) AS VARCHAR) || '-' || CAST(CAST(floor(age / 10) * 10 + 9 AS BIGINT) AS VARCHAR) END AS age_band,
       count(*) AS num_rides, CASE WHEN count(tripduration) > 0 THEN sign(sum(tripduration)) * CAST((abs(CAST(sum(tripduration) AS HUGEINT)) * 200 + count(tripduration) * 60) // (count(tripduration) * 120) AS DOUBLE) / 100 END AS avg_duration_min
FROM (SELECT *, year(starttime) - birth_year AS age FROM trips WHERE starttime IS NOT NULL)
GROUP BY 1
