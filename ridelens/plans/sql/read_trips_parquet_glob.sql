-- Every trip row.
SELECT * FROM trips
