-- Weather groups numbered by falling row count, ties by name.
WITH g AS (SELECT coalesce(w.weather_group, 'Unknown') AS Weather_Grouped FROM accidents a
           LEFT JOIN weather_groups w ON a.Weather_Condition = w.condition),
c AS (SELECT Weather_Grouped, CAST(count(*) AS BIGINT) AS rows FROM g GROUP BY 1)
SELECT Weather_Grouped, rows, CAST(row_number() OVER (ORDER BY rows DESC, Weather_Grouped) - 1 AS DOUBLE) AS weather_index FROM c
