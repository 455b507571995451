-- Well-formed record lines (14 fields) with missing-value tokens as null.
WITH l AS (SELECT line_id, file_name, line_no, regexp_replace(line, '\r$', '') AS t FROM accident_export_lines),
k AS (SELECT * FROM l WHERE t <> '' AND line_no <> 1 AND t <> 'ID,Severity,Start_Time,End_Time,Distance_mi,Temperature_F,Humidity_pct,Pressure_in,Visibility_mi,Wind_Speed_mph,Precipitation_in,Weather_Condition,City,Description'),
f AS (SELECT *, regexp_extract_all(t, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) AS raw FROM k),
u AS (SELECT *, len(raw) AS n_fields, list_transform(raw, lambda x: CASE WHEN x = '' THEN NULL WHEN starts_with(x, '"') THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END) AS v FROM f)
SELECT line_id,
       CASE WHEN v[1] IN ('NA', 'N/A', 'null', 'NaN', 'None', 'n/a', '#N/A', 'nan', 'NULL', '<NA>', '') THEN NULL ELSE v[1] END AS ID,
       TRY_CAST(CASE WHEN v[2] IN ('NA', 'N/A', 'null', 'NaN', 'None', 'n/a', '#N/A', 'nan', 'NULL', '<NA>', '') THEN NULL ELSE v[2] END AS INTEGER) AS Severity,
       CASE WHEN v[3] IN ('NA', 'N/A', 'null', 'NaN', 'None', 'n/a', '#N/A', 'nan', 'NULL', '<NA>', '') THEN NULL ELSE v[3] END AS Start_Time,
       CASE WHEN v[4] IN ('NA', 'N/A', 'null', 'NaN', 'None', 'n/a', '#N/A', 'nan', 'NULL', '<NA>', '') THEN NULL ELSE v[4] END AS End_Time,
       TRY_CAST(CASE WHEN v[5] IN ('NA', 'N/A', 'null', 'NaN', 'None', 'n/a', '#N/A', 'nan', 'NULL', '<NA>', '') THEN NULL ELSE v[5] END AS DOUBLE) AS Distance_mi,
       TRY_CAST(CASE WHEN v[6] IN ('NA', 'N/A', 'null', 'NaN', 'None', 'n/a', '#N/A', 'nan', 'NULL', '<NA>', '') THEN NULL ELSE v[6] END AS DOUBLE) AS Temperature_F,
       TRY_CAST(CASE WHEN v[7] IN ('NA', 'N/A', 'null', 'NaN', 'None', 'n/a', '#N/A', 'nan', 'NULL', '<NA>', '') THEN NULL ELSE v[7] END AS DOUBLE) AS Humidity_pct,
       TRY_CAST(CASE WHEN v[8] IN ('NA', 'N/A', 'null', 'NaN', 'None', 'n/a', '#N/A', 'nan', 'NULL', '<NA>', '') THEN NULL ELSE v[8] END AS DOUBLE) AS Pressure_in,
       TRY_CAST(CASE WHEN v[9] IN ('NA', 'N/A', 'null', 'NaN', 'None', 'n/a', '#N/A', 'nan', 'NULL', '<NA>', '') THEN NULL ELSE v[9] END AS DOUBLE) AS Visibility_mi,
       TRY_CAST(CASE WHEN v[10] IN ('NA', 'N/A', 'null', 'NaN', 'None', 'n/a', '#N/A', 'nan', 'NULL', '<NA>', '') THEN NULL ELSE v[10] END AS DOUBLE) AS Wind_Speed_mph,
       TRY_CAST(CASE WHEN v[11] IN ('NA', 'N/A', 'null', 'NaN', 'None', 'n/a', '#N/A', 'nan', 'NULL', '<NA>', '') THEN NULL ELSE v[11] END AS DOUBLE) AS Precipitation_in,
       CASE WHEN v[12] IN ('NA', 'N/A', 'null', 'NaN', 'None', 'n/a', '#N/A', 'nan', 'NULL', '<NA>', '') THEN NULL ELSE v[12] END AS Weather_Condition,
       CASE WHEN v[13] IN ('NA', 'N/A', 'null', 'NaN', 'None', 'n/a', '#N/A', 'nan', 'NULL', '<NA>', '') THEN NULL ELSE v[13] END AS City,
       CASE WHEN v[14] IN ('NA', 'N/A', 'null', 'NaN', 'None', 'n/a', '#N/A', 'nan', 'NULL', '<NA>', '') THEN NULL ELSE v[14] END AS Description
FROM u WHERE n_fields = 14
