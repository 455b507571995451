-- Missing weather readings filled from the nearest reading of the same station, six hours away or less.
WITH timed AS (SELECT row_number() OVER () AS r, *, epoch(CASE WHEN regexp_full_match(substr(Weather_Timestamp, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(Weather_Timestamp, 1, 19), '%Y-%m-%d %H:%M:%S') END) AS secs FROM accidents),
long AS (SELECT r, ID, Airport_Code, secs, c, v FROM (
  SELECT r, ID, Airport_Code, secs, 'Temperature_F' AS c, CASE WHEN NOT isnan(Temperature_F) THEN CAST(Temperature_F AS VARCHAR) END AS v FROM timed UNION ALL
  SELECT r, ID, Airport_Code, secs, 'Humidity_pct' AS c, CASE WHEN NOT isnan(Humidity_pct) THEN CAST(Humidity_pct AS VARCHAR) END AS v FROM timed UNION ALL
  SELECT r, ID, Airport_Code, secs, 'Pressure_in' AS c, CASE WHEN NOT isnan(Pressure_in) THEN CAST(Pressure_in AS VARCHAR) END AS v FROM timed UNION ALL
  SELECT r, ID, Airport_Code, secs, 'Visibility_mi' AS c, CASE WHEN NOT isnan(Visibility_mi) THEN CAST(Visibility_mi AS VARCHAR) END AS v FROM timed UNION ALL
  SELECT r, ID, Airport_Code, secs, 'Wind_Speed_mph' AS c, CASE WHEN NOT isnan(Wind_Speed_mph) THEN CAST(Wind_Speed_mph AS VARCHAR) END AS v FROM timed UNION ALL
  SELECT r, ID, Airport_Code, secs, 'Precipitation_in' AS c, CASE WHEN NOT isnan(Precipitation_in) THEN CAST(Precipitation_in AS VARCHAR) END AS v FROM timed UNION ALL
  SELECT r, ID, Airport_Code, secs, 'Weather_Condition' AS c, nullif(Weather_Condition, '') AS v FROM timed)),
found AS (SELECT m.r, m.c, d.v FROM long m JOIN long d ON d.Airport_Code = m.Airport_Code AND d.c = m.c AND abs(d.secs - m.secs) <= 21600
  WHERE m.v IS NULL AND d.v IS NOT NULL QUALIFY row_number() OVER (PARTITION BY m.r, m.c ORDER BY abs(d.secs - m.secs), d.secs, d.ID) = 1),
wide AS (SELECT r, count(*) AS filled, max(v) FILTER (WHERE c = 'Temperature_F') AS Temperature_F, max(v) FILTER (WHERE c = 'Humidity_pct') AS Humidity_pct, max(v) FILTER (WHERE c = 'Pressure_in') AS Pressure_in, max(v) FILTER (WHERE c = 'Visibility_mi') AS Visibility_mi, max(v) FILTER (WHERE c = 'Wind_Speed_mph') AS Wind_Speed_mph, max(v) FILTER (WHERE c = 'Precipitation_in') AS Precipitation_in, max(v) FILTER (WHERE c = 'Weather_Condition') AS Weather_Condition FROM found GROUP BY r)
SELECT t.ID, coalesce(CAST(w.Temperature_F AS DOUBLE), t.Temperature_F) AS Temperature_F, coalesce(CAST(w.Humidity_pct AS DOUBLE), t.Humidity_pct) AS Humidity_pct, coalesce(CAST(w.Pressure_in AS DOUBLE), t.Pressure_in) AS Pressure_in, coalesce(CAST(w.Visibility_mi AS DOUBLE), t.Visibility_mi) AS Visibility_mi, coalesce(CAST(w.Wind_Speed_mph AS DOUBLE), t.Wind_Speed_mph) AS Wind_Speed_mph, coalesce(CAST(w.Precipitation_in AS DOUBLE), t.Precipitation_in) AS Precipitation_in, coalesce(w.Weather_Condition, t.Weather_Condition) AS Weather_Condition,
  CAST(coalesce(w.filled, 0) AS INTEGER) AS filled FROM timed t LEFT JOIN wide w ON w.r = t.r
