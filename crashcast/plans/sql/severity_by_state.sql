-- Severe share per state over severities 1 to 4.
SELECT State, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE Severity IN (3, 4)) AS BIGINT) AS severe,
       CAST(count(*) FILTER (WHERE Severity IN (3, 4)) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS severe_share
FROM accidents WHERE Severity IN (1, 2, 3, 4) GROUP BY State
