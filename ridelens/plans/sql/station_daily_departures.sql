-- Departures and mean minutes per start station and day.
WITH sdd AS (SELECT start_station_id, CAST(starttime AS DATE) AS ride_date, count(*) AS departures, CASE WHEN count(tripduration) > 0 THEN sign(sum(tripduration)) * CAST((abs(CAST(sum(tripduration) AS HUGEINT)) * 200 + count(tripduration) * 60) // (count(tripduration) * 120) AS DOUBLE) / 100 END AS avg_duration_min
  FROM trips WHERE starttime IS NOT NULL AND start_station_id IS NOT NULL GROUP BY 1, 2)
SELECT * FROM sdd
