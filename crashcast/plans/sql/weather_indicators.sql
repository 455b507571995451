-- Weather group index and indicator array of every row.
WITH g AS (SELECT a.ID, coalesce(w.weather_group, 'Unknown') AS Weather_Grouped FROM accidents a
           LEFT JOIN weather_groups w ON a.Weather_Condition = w.condition),
c AS (SELECT Weather_Grouped, count(*) AS rows FROM g GROUP BY 1),
i AS (SELECT Weather_Grouped, row_number() OVER (ORDER BY rows DESC, Weather_Grouped) - 1 AS idx, count(*) OVER () AS k FROM c)
SELECT g.ID, CAST(i.idx AS DOUBLE) AS weather_index,
       list_transform(range(i.k), lambda j: CASE WHEN j = i.idx THEN 1.0 ELSE 0.0 END::DOUBLE) AS weather
FROM g JOIN i USING (Weather_Grouped)
