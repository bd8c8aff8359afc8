-- Full trip rows occurring more than once.
SELECT *, count(*) AS copies FROM trips GROUP BY ALL HAVING count(*) > 1
