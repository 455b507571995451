-- Every record line typed into the declared schema; tokens stay text.
WITH l AS (SELECT line_id, file_name, line_no, regexp_replace(line, '\r$', '') AS t FROM accident_export_lines),
k AS (SELECT * FROM l WHERE t <> '' AND line_no <> 1 AND t <> 'ID,Severity,Start_Time,End_Time,Distance_mi,Temperature_F,Humidity_pct,Pressure_in,Visibility_mi,Wind_Speed_mph,Precipitation_in,Weather_Condition,City,Description'),
f AS (SELECT *, regexp_extract_all(t, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) AS raw FROM k),
u AS (SELECT *, len(raw) AS n_fields, list_transform(raw, lambda x: CASE WHEN x = '' THEN NULL WHEN starts_with(x, '"') THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END) AS v FROM f)
SELECT line_id,
       v[1] AS ID,
       TRY_CAST(v[2] AS INTEGER) AS Severity,
       v[3] AS Start_Time,
       v[4] AS End_Time,
       TRY_CAST(v[5] AS DOUBLE) AS Distance_mi,
       TRY_CAST(v[6] AS DOUBLE) AS Temperature_F,
       TRY_CAST(v[7] AS DOUBLE) AS Humidity_pct,
       TRY_CAST(v[8] AS DOUBLE) AS Pressure_in,
       TRY_CAST(v[9] AS DOUBLE) AS Visibility_mi,
       TRY_CAST(v[10] AS DOUBLE) AS Wind_Speed_mph,
       TRY_CAST(v[11] AS DOUBLE) AS Precipitation_in,
       v[12] AS Weather_Condition,
       v[13] AS City,
       v[14] AS Description
FROM u
