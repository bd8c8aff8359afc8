-- Share of rides per day returning to their start station.
SELECT CAST(starttime AS DATE) AS ride_date, count(*) AS num_rides, count(*) FILTER (WHERE start_station_id = end_station_id) AS round_trips,
       count(*) FILTER (WHERE start_station_id = end_station_id) / count(*) AS share
FROM trips WHERE starttime IS NOT NULL AND start_station_id IS NOT NULL AND end_station_id IS NOT NULL GROUP BY 1
