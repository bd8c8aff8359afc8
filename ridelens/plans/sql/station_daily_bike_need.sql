-- Lowest and highest balance of bikes per station and date, starting from 0 at midnight.
WITH t AS (SELECT DISTINCT * FROM trips WHERE starttime IS NOT NULL),
changes AS (
  SELECT start_station_id AS station_id, starttime AS moment, -1 AS change FROM t WHERE start_station_id IS NOT NULL
  UNION ALL SELECT end_station_id, stoptime, 1 FROM t WHERE end_station_id IS NOT NULL AND stoptime IS NOT NULL
),
balances AS (
  SELECT DISTINCT station_id, CAST(moment AS DATE) AS flow_date, moment,
         sum(change) OVER (PARTITION BY station_id, CAST(moment AS DATE) ORDER BY moment RANGE UNBOUNDED PRECEDING) AS balance
  FROM changes
),
extremes AS (SELECT station_id, flow_date, min(balance) AS lowest, max(balance) AS highest FROM balances GROUP BY 1, 2)
SELECT station_id, flow_date, CAST(greatest(-lowest, 0) AS BIGINT) AS bikes_needed, CAST(greatest(highest, 0) AS BIGINT) AS docks_needed,
       min(moment) FILTER (WHERE balance = lowest AND lowest < 0) AS lowest_at
FROM balances JOIN extremes USING (station_id, flow_date) GROUP BY station_id, flow_date, lowest, highest
