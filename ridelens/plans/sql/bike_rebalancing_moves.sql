-- Consecutive trips of a bike where it starts away from where it was left.
WITH t AS (SELECT DISTINCT * FROM trips WHERE bikeid IS NOT NULL AND starttime IS NOT NULL AND start_station_id IS NOT NULL AND end_station_id IS NOT NULL),
p AS (SELECT *, lag(end_station_id) OVER w AS pe, lag(stoptime) OVER w AS ps, row_number() OVER w AS rn FROM t
  WINDOW w AS (PARTITION BY bikeid ORDER BY starttime NULLS FIRST, stoptime NULLS FIRST, tripduration NULLS FIRST, start_station_id NULLS FIRST, start_station_name NULLS FIRST, start_station_latitude NULLS FIRST, start_station_longitude NULLS FIRST, end_station_id NULLS FIRST, end_station_name NULLS FIRST, end_station_latitude NULLS FIRST, end_station_longitude NULLS FIRST, bikeid NULLS FIRST, usertype NULLS FIRST, birth_year NULLS FIRST, gender NULLS FIRST))
SELECT bikeid, pe AS from_station_id, start_station_id AS to_station_id, ps AS left_at, starttime AS taken_at
FROM p WHERE rn > 1 AND start_station_id <> pe
