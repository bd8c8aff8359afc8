-- Ride days with calendar, mean weather and the rides of earlier days.
WITH daily AS (SELECT CAST(starttime AS DATE) AS ride_date, count(*) AS num_rides FROM trips WHERE starttime IS NOT NULL GROUP BY 1),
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
SELECT d.ride_date, CASE WHEN d.ride_date >= DATE '2018-01-01' THEN 'test' ELSE 'train' END AS part, d.num_rides,
       isodow(d.ride_date) AS day_number, month(d.ride_date) AS month,
       r.temp_f, r.max_temp_f, r.min_temp_f, r.wind_speed_knots, r.precip_in,
       y.num_rides AS rides_1d, w.num_rides AS rides_7d,
       (SELECT avg(e.num_rides) FROM daily e WHERE e.ride_date BETWEEN d.ride_date - 28 AND d.ride_date - 1) AS mean_28d
FROM daily d LEFT JOIN readings r ON r.weather_date = d.ride_date
LEFT JOIN daily y ON y.ride_date = d.ride_date - 1
LEFT JOIN daily w ON w.ride_date = d.ride_date - 7
