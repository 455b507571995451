-- Rows whose start or end cannot be parsed, with the failing side.
WITH t AS (SELECT ID, Start_Time, End_Time, CASE WHEN regexp_full_match(substr(Start_Time, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(Start_Time, 1, 19), '%Y-%m-%d %H:%M:%S') END AS s, CASE WHEN regexp_full_match(substr(End_Time, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(End_Time, 1, 19), '%Y-%m-%d %H:%M:%S') END AS e FROM accidents)
SELECT ID, Start_Time, End_Time,
       CASE WHEN s IS NULL AND e IS NULL THEN 'both' WHEN s IS NULL THEN 'start' ELSE 'end' END AS reason
FROM t WHERE s IS NULL OR e IS NULL
