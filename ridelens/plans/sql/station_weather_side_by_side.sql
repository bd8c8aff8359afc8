-- Ride days beside the weather of the three LA GUARDIA stations that report.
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
found AS (SELECT DISTINCT usaf AS stn, wban FROM stations WHERE contains(name, 'LA GUARDIA')),
readings AS (
  SELECT CAST(try_strptime(year || '-' || mo || '-' || da, '%Y-%m-%d') AS DATE) AS ride_date, stn, wban, temp, prcp
  FROM shards JOIN found USING (stn, wban) WHERE suffix BETWEEN '13' AND '18'
),
w AS (
SELECT ride_date,
       avg(temp) FILTER (WHERE stn = '725030' AND wban = '14732' AND temp <> 9999.9) AS temp_f_725030_14732,
       avg(prcp) FILTER (WHERE stn = '725030' AND wban = '14732' AND prcp <> 99.99) AS precip_in_725030_14732,
       avg(temp) FILTER (WHERE stn = '725033' AND wban = '94728' AND temp <> 9999.9) AS temp_f_725033_94728,
       avg(prcp) FILTER (WHERE stn = '725033' AND wban = '94728' AND prcp <> 99.99) AS precip_in_725033_94728,
       avg(temp) FILTER (WHERE stn = '999999' AND wban = '14786' AND temp <> 9999.9) AS temp_f_999999_14786,
       avg(prcp) FILTER (WHERE stn = '999999' AND wban = '14786' AND prcp <> 99.99) AS precip_in_999999_14786
FROM readings WHERE ride_date IS NOT NULL GROUP BY ride_date
),
daily AS (
  SELECT CAST(starttime AS DATE) AS ride_date, count(*) AS num_rides,
         CASE WHEN count(tripduration) > 0 THEN sign(sum(tripduration)) * CAST((abs(CAST(sum(tripduration) AS HUGEINT)) * 200 + count(tripduration) * 60) // (count(tripduration) * 120) AS DOUBLE) / 100 END AS avg_duration_min
  FROM trips WHERE starttime IS NOT NULL GROUP BY 1
)
SELECT d.ride_date, dayname(d.ride_date) AS day_of_week, CAST(month(d.ride_date) AS BIGINT) AS month, d.avg_duration_min, d.num_rides,
       w.temp_f_725030_14732, w.precip_in_725030_14732, w.temp_f_725033_94728, w.precip_in_725033_94728, w.temp_f_999999_14786, w.precip_in_999999_14786
FROM daily d JOIN w ON d.ride_date = w.ride_date ORDER BY d.ride_date
