-- Usual name and position, departures, arrivals and time in use per bike station id.
WITH ends AS (
  SELECT start_station_id AS id, trim(start_station_name, ' ') AS name, start_station_latitude AS lat, start_station_longitude AS lon, starttime AS moment, 1 AS d
  FROM trips WHERE start_station_id IS NOT NULL
  UNION ALL
  SELECT end_station_id, trim(end_station_name, ' '), end_station_latitude, end_station_longitude, stoptime, 0 FROM trips WHERE end_station_id IS NOT NULL
),
names AS (SELECT id, name, row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, name) AS r FROM ends WHERE name <> '' GROUP BY id, name),
places AS (
  SELECT id, lat, lon, row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, lat, lon) AS r
  FROM ends WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY id, lat, lon
),
totals AS (SELECT id, CAST(sum(d) AS BIGINT) AS departures, CAST(sum(1 - d) AS BIGINT) AS arrivals, min(moment) AS first_used, max(moment) AS last_used FROM ends GROUP BY id)
SELECT t.id AS station_id, n.name AS station_name, p.lat AS latitude, p.lon AS longitude, departures, arrivals, first_used, last_used
FROM totals t LEFT JOIN names n ON n.id = t.id AND n.r = 1 LEFT JOIN places p ON p.id = t.id AND p.r = 1
