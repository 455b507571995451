-- Severe share per weather group over severities 1 to 4.
WITH g AS (SELECT a.Severity, coalesce(w.weather_group, 'Unknown') AS Weather_Grouped FROM accidents a
           LEFT JOIN weather_groups w ON a.Weather_Condition = w.condition WHERE a.Severity IN (1, 2, 3, 4))
SELECT Weather_Grouped, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE Severity IN (3, 4)) AS BIGINT) AS severe,
       CAST(count(*) FILTER (WHERE Severity IN (3, 4)) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS severe_share
FROM g GROUP BY Weather_Grouped
