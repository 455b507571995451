-- Rows and severe rows per start day, severities 1 to 4, parseable starts only.
WITH d AS (SELECT CAST(CASE WHEN regexp_full_match(substr(Start_Time, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(Start_Time, 1, 19), '%Y-%m-%d %H:%M:%S') END AS DATE) AS day, Severity FROM accidents WHERE Severity IN (1, 2, 3, 4))
SELECT day, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE Severity IN (3, 4)) AS BIGINT) AS severe
FROM d WHERE day IS NOT NULL GROUP BY day
