-- Unscaled feature arrays of rows with every model input.
WITH t AS (SELECT a.ID, Humidity_pct, Distance_mi, Pressure_in, Temperature_F, Visibility_mi, Wind_Speed_mph, Precipitation_in,
                  coalesce(w.weather_group, 'Unknown') AS g, CAST(epoch(CASE WHEN regexp_full_match(substr(End_Time, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(End_Time, 1, 19), '%Y-%m-%d %H:%M:%S') END) - epoch(CASE WHEN regexp_full_match(substr(Start_Time, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(Start_Time, 1, 19), '%Y-%m-%d %H:%M:%S') END) AS DOUBLE) / 60 AS d
           FROM accidents a LEFT JOIN weather_groups w ON a.Weather_Condition = w.condition),
r AS (SELECT * FROM t WHERE Humidity_pct IS NOT NULL AND NOT isnan(Humidity_pct) AND Distance_mi IS NOT NULL AND NOT isnan(Distance_mi)
      AND Pressure_in IS NOT NULL AND NOT isnan(Pressure_in) AND Temperature_F IS NOT NULL AND NOT isnan(Temperature_F)
      AND Visibility_mi IS NOT NULL AND NOT isnan(Visibility_mi) AND Wind_Speed_mph IS NOT NULL AND NOT isnan(Wind_Speed_mph)
      AND Precipitation_in IS NOT NULL AND NOT isnan(Precipitation_in) AND d IS NOT NULL),
c AS (SELECT g, count(*) AS rows FROM r GROUP BY g),
i AS (SELECT g, row_number() OVER (ORDER BY rows DESC, g) - 1 AS idx, count(*) OVER () AS k FROM c)
SELECT r.ID, list_concat([Humidity_pct, Distance_mi, Pressure_in, Temperature_F, Visibility_mi, Wind_Speed_mph, Precipitation_in],
       list_transform(range(i.k), lambda j: CASE WHEN j = i.idx THEN 1.0 ELSE 0.0 END::DOUBLE), [d]) AS features
FROM r JOIN i USING (g)
