-- End minus start in fractional minutes.
WITH t AS (SELECT ID, CASE WHEN regexp_full_match(substr(Start_Time, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(Start_Time, 1, 19), '%Y-%m-%d %H:%M:%S') END AS s, CASE WHEN regexp_full_match(substr(End_Time, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(End_Time, 1, 19), '%Y-%m-%d %H:%M:%S') END AS e FROM accidents)
SELECT ID, CAST(epoch(e) - epoch(s) AS DOUBLE) / 60 AS Duration_Minutes FROM t
