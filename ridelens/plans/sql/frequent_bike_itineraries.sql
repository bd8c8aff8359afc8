-- Chains of successive trips that meet at their stations, run by at least 1% of the bikes and by two.
WITH t AS (SELECT DISTINCT * FROM trips WHERE bikeid IS NOT NULL AND starttime IS NOT NULL AND start_station_id IS NOT NULL AND end_station_id IS NOT NULL),
placed AS (
  SELECT bikeid, start_station_id AS a, end_station_id AS b, row_number() OVER w AS place, coalesce(lag(end_station_id) OVER w <> start_station_id, true) AS breaks
  FROM t WINDOW w AS (PARTITION BY bikeid ORDER BY starttime, stoptime NULLS LAST, start_station_id, end_station_id)
),
parts AS (SELECT *, sum(breaks::INT) OVER (PARTITION BY bikeid ORDER BY place) AS part FROM placed),
chains AS (SELECT bikeid, list_append(list(a ORDER BY place), last(b ORDER BY place)) AS s FROM parts GROUP BY bikeid, part HAVING count(*) > 1),
firsts AS (SELECT bikeid, s, unnest(range(1, len(s) - 1)) AS i FROM chains),
runs AS (SELECT bikeid, s, i, unnest(range(i + 2, len(s) + 1)) AS j FROM firsts)
SELECT s[i:j] AS itinerary, count(DISTINCT bikeid) AS num_bikes, count(*) AS num_runs
FROM runs GROUP BY 1
HAVING num_bikes >= 2 AND 100 * num_bikes >= (SELECT count(DISTINCT bikeid) FROM t)
