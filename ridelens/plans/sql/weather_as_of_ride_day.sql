-- Daily rides with the station's latest weather on or before the day.
WITH daily AS (
  SELECT CAST(starttime AS DATE) AS ride_date, count(*) AS num_rides, sum(tripduration) AS s, count(tripduration) AS n
  FROM trips WHERE starttime IS NOT NULL GROUP BY 1
),
shards AS (
  SELECT * FROM gsod2013 UNION ALL SELECT * FROM gsod2014 UNION ALL SELECT * FROM gsod2015
  UNION ALL SELECT * FROM gsod2016 UNION ALL SELECT * FROM gsod2017 UNION ALL SELECT * FROM gsod2018
),
readings AS (
  SELECT CAST(strptime(year || '-' || mo || '-' || da, '%Y-%m-%d') AS DATE) AS weather_date,
         avg(nullif(temp, 9999.9)) AS temp_f, avg(nullif(max, 9999.9)) AS max_temp_f, avg(nullif(min, 9999.9)) AS min_temp_f,
         avg(nullif(TRY_CAST(trim(wdsp) AS DOUBLE), 999.9)) AS wind_speed_knots, avg(nullif(prcp, 99.99)) AS precip_in
  FROM shards WHERE stn = '725030' GROUP BY 1
)
SELECT d.ride_date, d.num_rides,
       CASE WHEN n > 0 THEN sign(s) * CAST((abs(CAST(s AS HUGEINT)) * 200 + n * 60) // (n * 120) AS DOUBLE) / 100 END AS avg_duration_min,
       r.weather_date, CAST(d.ride_date - r.weather_date AS BIGINT) AS age_days,
       r.temp_f, r.max_temp_f, r.min_temp_f, r.wind_speed_knots, r.precip_in
FROM daily d ASOF LEFT JOIN readings r ON d.ride_date >= r.weather_date
ORDER BY d.ride_date
