-- Rides and mean minutes per hour of day, all 24 hours.
WITH h AS (SELECT CAST(hour(starttime) AS BIGINT) AS start_hour, count(*) AS num_rides, sum(tripduration) AS s, count(tripduration) AS n
  FROM trips WHERE starttime IS NOT NULL GROUP BY 1)
SELECT g.x AS start_hour, coalesce(h.num_rides, 0) AS num_rides, CASE WHEN h.n > 0 THEN sign(h.s) * CAST((abs(CAST(h.s AS HUGEINT)) * 200 + h.n * 60) // (h.n * 120) AS DOUBLE) / 100 END AS avg_duration_min
FROM range(24) AS g(x) LEFT JOIN h ON h.start_hour = g.x ORDER BY 1
