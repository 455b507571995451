-- Severe share per calendar month of the parsed start time over severities 1 to 4.
WITH m AS (SELECT CAST(date_trunc('month', CASE WHEN regexp_full_match(substr(Start_Time, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(Start_Time, 1, 19), '%Y-%m-%d %H:%M:%S') END) AS DATE) AS start_month, Severity FROM accidents WHERE Severity IN (1, 2, 3, 4))
SELECT start_month, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE Severity IN (3, 4)) AS BIGINT) AS severe,
       CAST(count(*) FILTER (WHERE Severity IN (3, 4)) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS severe_share
FROM m GROUP BY start_month
