-- IDs on more than one well-formed record line.
WITH l AS (SELECT line_id, file_name, line_no, regexp_replace(line, '\r$', '') AS t FROM accident_export_lines),
k AS (SELECT * FROM l WHERE t <> '' AND line_no <> 1 AND t <> 'ID,Severity,Start_Time,End_Time,Distance_mi,Temperature_F,Humidity_pct,Pressure_in,Visibility_mi,Wind_Speed_mph,Precipitation_in,Weather_Condition,City,Description'),
f AS (SELECT *, regexp_extract_all(t, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) AS raw FROM k),
u AS (SELECT *, len(raw) AS n_fields, list_transform(raw, lambda x: CASE WHEN x = '' THEN NULL WHEN starts_with(x, '"') THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END) AS v FROM f)
SELECT v[1] AS ID, CAST(count(*) AS BIGINT) AS copies, list(line_id ORDER BY line_id) AS line_ids
FROM u WHERE n_fields = 14 GROUP BY v[1] HAVING count(*) > 1
