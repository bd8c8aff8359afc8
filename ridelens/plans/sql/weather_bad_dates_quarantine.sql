-- Shard rows whose date parts form no real date, with the reason.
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
p AS (SELECT *, TRY_CAST(year AS BIGINT) AS yi, TRY_CAST(mo AS BIGINT) AS mi, TRY_CAST(da AS BIGINT) AS di FROM shards),
c AS (SELECT 'gsod20' || suffix AS shard, stn, year, mo, da,
  CASE WHEN year IS NULL OR mo IS NULL OR da IS NULL THEN 'missing_part'
       WHEN NOT (regexp_full_match(year, '[0-9]+') AND regexp_full_match(mo, '[0-9]+') AND regexp_full_match(da, '[0-9]+')) OR yi IS NULL OR mi IS NULL OR di IS NULL THEN 'not_a_number'
       WHEN mi < 1 OR mi > 12 THEN 'bad_month'
       WHEN di < 1 OR di > CASE WHEN mi = 2 THEN CASE WHEN (yi % 4 = 0 AND yi % 100 <> 0) OR yi % 400 = 0 THEN 29 ELSE 28 END WHEN mi IN (4, 6, 9, 11) THEN 30 ELSE 31 END THEN 'bad_day' END AS reason
  FROM p)
SELECT * FROM c WHERE reason IS NOT NULL
