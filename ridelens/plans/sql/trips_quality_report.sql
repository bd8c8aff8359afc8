-- Counts of faulty trip rows per check.
WITH c AS (SELECT count(*) FILTER (WHERE true) AS rows,
  count(*) FILTER (WHERE starttime IS NULL) AS null_starttime,
  count(*) FILTER (WHERE tripduration IS NULL) AS null_tripduration,
  count(*) FILTER (WHERE start_station_id IS NULL) AS null_start_station,
  count(*) FILTER (WHERE end_station_id IS NULL) AS null_end_station,
  count(*) FILTER (WHERE tripduration < 60) AS duration_under_60s,
  count(*) FILTER (WHERE tripduration > 86400) AS duration_over_24h,
  count(*) FILTER (WHERE stoptime < starttime) AS stop_before_start,
  count(*) FILTER (WHERE birth_year < 1920) AS birth_year_before_1920,
  count(*) FILTER (WHERE usertype IS NULL OR regexp_full_match(usertype, '\s*')) AS empty_usertype
  FROM trips),
u AS (UNPIVOT c ON rows, null_starttime, null_tripduration, null_start_station, null_end_station, duration_under_60s, duration_over_24h, stop_before_start, birth_year_before_1920, empty_usertype INTO NAME "check" VALUE bad_rows)
SELECT "check", bad_rows, CASE WHEN (SELECT rows FROM c) > 0 THEN bad_rows / (SELECT rows FROM c) END AS share FROM u
