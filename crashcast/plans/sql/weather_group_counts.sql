-- Rows per weather group over every accident row.
SELECT coalesce(w.weather_group, 'Unknown') AS Weather_Grouped, CAST(count(*) AS BIGINT) AS rows
FROM accidents a LEFT JOIN weather_groups w ON a.Weather_Condition = w.condition GROUP BY 1
