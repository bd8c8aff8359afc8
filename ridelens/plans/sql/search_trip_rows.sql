-- Trip rows where any column's text contains 'clinton', ignoring case.
SELECT * FROM trips WHERE
   coalesce(contains(lower(CAST(tripduration AS VARCHAR)), 'clinton'), false)
 OR coalesce(contains(lower(CAST(starttime AS VARCHAR)), 'clinton'), false)
 OR coalesce(contains(lower(CAST(stoptime AS VARCHAR)), 'clinton'), false)
 OR coalesce(contains(lower(CAST(start_station_id AS VARCHAR)), 'clinton'), false)
 OR coalesce(contains(lower(CAST(start_station_name AS VARCHAR)), 'clinton'), false)
 OR coalesce(contains(lower(CAST(start_station_latitude AS VARCHAR)), 'clinton'), false)
 OR coalesce(contains(lower(CAST(start_station_longitude AS VARCHAR)), 'clinton'), false)
 OR coalesce(contains(lower(CAST(end_station_id AS VARCHAR)), 'clinton'), false)
 OR coalesce(contains(lower(CAST(end_station_name AS VARCHAR)), 'clinton'), false)
 OR coalesce(contains(lower(CAST(end_station_latitude AS VARCHAR)), 'clinton'), false)
 OR coalesce(contains(lower(CAST(end_station_longitude AS VARCHAR)), 'clinton'), false)
 OR coalesce(contains(lower(CAST(bikeid AS VARCHAR)), 'clinton'), false)
 OR coalesce(contains(lower(CAST(usertype AS VARCHAR)), 'clinton'), false)
 OR coalesce(contains(lower(CAST(birth_year AS VARCHAR)), 'clinton'), false)
 OR coalesce(contains(lower(CAST(gender AS VARCHAR)), 'clinton'), false)
