-- Rides per weekday and hour, all 168 cells.
WITH c AS (SELECT CAST(isodow(CAST(starttime AS DATE)) AS BIGINT) AS day_number, CAST(hour(starttime) AS BIGINT) AS start_hour, count(*) AS n
  FROM trips WHERE starttime IS NOT NULL GROUP BY 1, 2),
cells AS (SELECT d.x + 1 AS day_number, h.x AS start_hour FROM range(7) AS d(x), range(24) AS h(x))
SELECT cells.day_number, dayname(DATE '2024-01-01' + CAST(cells.day_number - 1 AS INTEGER)) AS day_of_week, cells.start_hour,
       coalesce(c.n, 0) AS num_rides
FROM cells LEFT JOIN c USING (day_number, start_hour) ORDER BY 1, 3
