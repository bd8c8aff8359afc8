-- Nearest reporting weather station of each bike station, by brute force.
WITH shards AS (
SELECT '12' AS suffix, * FROM gsod2012
  UNION ALL SELECT '13', * FROM gsod2013
  UNION ALL SELECT '14', * FROM gsod2014
  UNION ALL SELECT '15', * FROM gsod2015
  UNION ALL SELECT '16', * FROM gsod2016
  UNION ALL SELECT '17', * FROM gsod2017
  UNION ALL SELECT '18', * FROM gsod2018
  UNION ALL SELECT '19', * FROM gsod2019
),
b AS (SELECT start_station_id AS station_id, start_station_latitude AS lat, start_station_longitude AS lon,
  row_number() OVER (PARTITION BY start_station_id ORDER BY starttime, start_station_latitude, start_station_longitude) AS rn
  FROM trips WHERE starttime IS NOT NULL AND start_station_id IS NOT NULL AND start_station_latitude IS NOT NULL AND start_station_longitude IS NOT NULL),
w AS (SELECT usaf, wban, lat, lon FROM stations WHERE lat IS NOT NULL AND lon IS NOT NULL
  AND usaf IN (SELECT stn FROM shards WHERE suffix BETWEEN '13' AND '18' AND stn IS NOT NULL)),
d AS (SELECT b.station_id, w.usaf, w.wban, 2 * 6371.0088 * asin(least(1.0, sqrt(pow(sin((radians(w.lat) - radians(b.lat)) / 2), 2) + cos(radians(b.lat)) * cos(radians(w.lat)) * pow(sin((radians(w.lon) - radians(b.lon)) / 2), 2)))) AS distance_km FROM b, w WHERE b.rn = 1)
SELECT station_id, usaf, wban, distance_km FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY distance_km, usaf, wban) AS k FROM d) WHERE k = 1
