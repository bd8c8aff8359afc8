-- Distinct full trip rows with a start time.
SELECT DISTINCT * FROM trips WHERE starttime IS NOT NULL
