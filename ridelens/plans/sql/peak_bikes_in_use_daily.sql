-- The most bikes under way at one moment of each date; the number only rises at a start or at midnight.
WITH t AS (SELECT DISTINCT * FROM trips WHERE starttime IS NOT NULL AND stoptime > starttime),
days AS (SELECT DISTINCT CAST(unnest(generate_series(date_trunc('day', starttime), stoptime, INTERVAL 1 DAY)) AS TIMESTAMP) AS d FROM t),
instants AS (SELECT d AS moment FROM days UNION SELECT starttime FROM t),
under_way AS (SELECT moment, count(*) AS n FROM instants JOIN t ON t.starttime <= moment AND t.stoptime > moment GROUP BY moment)
SELECT CAST(moment AS DATE) AS use_date, n AS peak_bikes, moment AS peak_at FROM under_way
QUALIFY row_number() OVER (PARTITION BY CAST(moment AS DATE) ORDER BY n DESC, moment) = 1
ORDER BY use_date
