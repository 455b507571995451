-- Forecasts of the fixed scoring rule per start day, with the severities known for them.
WITH told AS (SELECT DISTINCT ID, CAST(CASE WHEN regexp_full_match(substr(Start_Time, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    THEN try_strptime(substr(Start_Time, 1, 19), '%Y-%m-%d %H:%M:%S') END AS DATE) AS day,
  Humidity_pct + 10.0 * (10.0 - Visibility_mi) >= 130 AS said FROM accidents
  WHERE Humidity_pct IS NOT NULL AND NOT isnan(Humidity_pct) AND Visibility_mi IS NOT NULL AND NOT isnan(Visibility_mi)),
known AS (SELECT DISTINCT ID, Severity NOT IN (1, 2) AS severe FROM accidents WHERE Severity IS NOT NULL),
c AS (SELECT day, count(*) AS forecasts, count(*) FILTER (WHERE severe IS NULL) AS pending, count(*) FILTER (WHERE said AND severe) AS tp,
  count(*) FILTER (WHERE said AND NOT severe) AS fp, count(*) FILTER (WHERE NOT said AND severe) AS fn, count(*) FILTER (WHERE NOT said AND NOT severe) AS tn
  FROM told LEFT JOIN known USING (ID) GROUP BY day)
SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE CAST((20000 * tp + tp + fp) // (2 * (tp + fp)) AS DOUBLE) / 10000.0 END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE CAST((20000 * tp + tp + fn) // (2 * (tp + fn)) AS DOUBLE) / 10000.0 END AS recall FROM c
