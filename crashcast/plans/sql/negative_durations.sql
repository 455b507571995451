-- Rows that end before they start.
WITH t AS (SELECT ID, Start_Time, End_Time, CAST(epoch(CASE WHEN regexp_full_match(substr(End_Time, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(End_Time, 1, 19), '%Y-%m-%d %H:%M:%S') END) - epoch(CASE WHEN regexp_full_match(substr(Start_Time, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(Start_Time, 1, 19), '%Y-%m-%d %H:%M:%S') END) AS DOUBLE) / 60 AS d FROM accidents)
SELECT ID, Start_Time, End_Time, d AS Duration_Minutes FROM t WHERE d < 0
