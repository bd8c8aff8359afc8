-- The 50 most travelled start-end pairs.
WITH c AS (SELECT start_station_id, end_station_id, count(*) AS num_rides, CASE WHEN count(tripduration) > 0 THEN sign(sum(tripduration)) * CAST((abs(CAST(sum(tripduration) AS HUGEINT)) * 200 + count(tripduration) * 60) // (count(tripduration) * 120) AS DOUBLE) / 100 END AS avg_duration_min
  FROM trips WHERE starttime IS NOT NULL AND start_station_id IS NOT NULL AND end_station_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (ORDER BY num_rides DESC, start_station_id, end_station_id) AS rank FROM c)
SELECT rank, start_station_id, end_station_id, num_rides, avg_duration_min FROM r WHERE rank <= 50 ORDER BY rank
