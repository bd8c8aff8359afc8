-- Every start of a bike with its next stop, unless the bike started again before it.
WITH starts AS (SELECT DISTINCT bikeid, starttime, start_station_id FROM trips WHERE bikeid IS NOT NULL AND starttime IS NOT NULL),
times AS (SELECT DISTINCT bikeid, starttime FROM starts),
stops AS (SELECT bikeid, stoptime, min(end_station_id) AS end_station_id FROM trips WHERE bikeid IS NOT NULL AND stoptime IS NOT NULL GROUP BY ALL),
again AS (SELECT bikeid, starttime, lead(starttime) OVER (PARTITION BY bikeid ORDER BY starttime) AS next_start FROM times),
ended AS (
  SELECT a.bikeid, a.starttime, p.stoptime, p.end_station_id, a.next_start
  FROM again a ASOF JOIN stops p ON a.bikeid = p.bikeid AND a.starttime < p.stoptime
)
SELECT s.bikeid, s.starttime, s.start_station_id, e.stoptime, e.end_station_id
FROM starts s LEFT JOIN ended e ON e.bikeid = s.bikeid AND e.starttime = s.starttime AND (e.next_start IS NULL OR e.next_start >= e.stoptime)
