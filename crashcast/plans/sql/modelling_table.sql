-- The modelling table of every accident row.
SELECT a.ID, CAST(CASE WHEN Severity IN (1, 2) THEN 0 ELSE 1 END AS INTEGER) AS Severity_Binary, Distance_mi AS Distance, Humidity_pct AS Humidity,
       Pressure_in AS Pressure, Temperature_F AS Temperature, Visibility_mi AS Visibility,
       Wind_Speed_mph AS Wind_Speed, Precipitation_in AS Precipitation,
       coalesce(w.weather_group, 'Unknown') AS Weather_Grouped,
       CAST(epoch(CASE WHEN regexp_full_match(substr(End_Time, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(End_Time, 1, 19), '%Y-%m-%d %H:%M:%S') END) - epoch(CASE WHEN regexp_full_match(substr(Start_Time, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(Start_Time, 1, 19), '%Y-%m-%d %H:%M:%S') END) AS DOUBLE) / 60 AS Duration_Minutes
FROM accidents a LEFT JOIN weather_groups w ON a.Weather_Condition = w.condition
