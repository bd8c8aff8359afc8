-- Trips whose duration differs from stop minus start by more than a second.
WITH g AS (SELECT starttime, stoptime, tripduration, start_station_id, bikeid,
  CAST(date_diff('microsecond', starttime, stoptime) AS DOUBLE) / 1000000 AS gap_seconds
  FROM trips WHERE starttime IS NOT NULL AND stoptime IS NOT NULL AND tripduration IS NOT NULL)
SELECT *, gap_seconds - tripduration AS difference FROM g WHERE abs(gap_seconds - tripduration) > 1
