-- Station records differing in name, call sign or elevation from the previous record of the same station.
WITH s AS (SELECT DISTINCT * FROM stations),
p AS (
  SELECT *, lag(begin) OVER w AS prev_begin, lag(name) OVER w AS prev_name, lag(call) OVER w AS prev_call,
         lag(elev) OVER w AS prev_elev, row_number() OVER w AS rn
  FROM s
  WINDOW w AS (PARTITION BY usaf, wban ORDER BY begin NULLS FIRST, usaf NULLS FIRST, wban NULLS FIRST, name NULLS FIRST,
               country NULLS FIRST, state NULLS FIRST, call NULLS FIRST, lat NULLS FIRST, lon NULLS FIRST, elev NULLS FIRST,
               "end" NULLS FIRST)
),
c AS (
  SELECT *, list_filter([CASE WHEN name IS DISTINCT FROM prev_name THEN 'name' END,
                         CASE WHEN call IS DISTINCT FROM prev_call THEN 'call' END,
                         CASE WHEN elev IS DISTINCT FROM prev_elev THEN 'elev' END], lambda x: x IS NOT NULL) AS changed
  FROM p WHERE rn > 1
)
SELECT usaf, wban, prev_begin, begin, changed, prev_name, name, prev_call, call, prev_elev, elev FROM c WHERE len(changed) > 0
