-- Weather group by exact vocabulary match, else Unknown.
SELECT a.ID, a.Weather_Condition, coalesce(w.weather_group, 'Unknown') AS Weather_Grouped
FROM accidents a LEFT JOIN weather_groups w ON a.Weather_Condition = w.condition
