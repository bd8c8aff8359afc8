-- Bike station ids recorded under more than one name.
WITH e AS (SELECT start_station_id AS id, start_station_name AS name FROM trips UNION ALL SELECT end_station_id, end_station_name FROM trips),
p AS (SELECT id, name, count(*) AS c FROM e WHERE id IS NOT NULL AND name IS NOT NULL GROUP BY 1, 2),
v AS (SELECT id, count(*) AS n_variants,
  count(DISTINCT replace(upper(trim(regexp_replace(name, '\s+', ' ', 'g'))), ' AND ', ' & ')) AS n_normalised
  FROM p GROUP BY 1 HAVING count(*) >= 2),
t AS (SELECT id, trim(name) AS t, sum(c) AS c FROM p GROUP BY 1, 2),
b AS (SELECT id, t FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY c DESC, t) AS rn FROM t) WHERE rn = 1)
SELECT v.id AS station_id, b.t AS station_name, v.n_variants, v.n_normalised FROM v LEFT JOIN b USING (id)
