-- The 20 busiest start stations.
WITH b AS (SELECT start_station_id, start_station_name FROM trips WHERE starttime IS NOT NULL AND start_station_id IS NOT NULL),
c AS (SELECT start_station_id, count(*) AS num_rides FROM b GROUP BY 1),
t AS (SELECT start_station_id, trim(start_station_name) AS t, count(*) AS c FROM b WHERE start_station_name IS NOT NULL GROUP BY 1, 2),
nm AS (SELECT start_station_id, t AS station_name FROM (SELECT *, row_number() OVER (PARTITION BY start_station_id ORDER BY c DESC, t) AS rn FROM t) WHERE rn = 1),
r AS (SELECT *, row_number() OVER (ORDER BY num_rides DESC, start_station_id) AS rank, num_rides / sum(num_rides) OVER () AS share FROM c)
SELECT r.rank, r.start_station_id, nm.station_name, r.num_rides, r.share FROM r LEFT JOIN nm USING (start_station_id)
WHERE r.rank <= 20 ORDER BY r.rank
