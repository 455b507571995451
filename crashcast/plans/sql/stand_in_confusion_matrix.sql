-- Four confusion cells of the fixed scoring rule, zero cells included.
WITH s AS (SELECT a.*, Humidity_pct + 10.0 * (10.0 - Visibility_mi) AS score,
  CAST(CASE WHEN Severity IN (1, 2) THEN 0 ELSE 1 END AS DOUBLE) AS label FROM accidents a
  WHERE Humidity_pct IS NOT NULL AND NOT isnan(Humidity_pct) AND Visibility_mi IS NOT NULL AND NOT isnan(Visibility_mi)),
p AS (SELECT *, CASE WHEN score >= 130 THEN 1.0 ELSE 0.0 END AS prediction FROM s),
cells AS (SELECT * FROM (VALUES (0.0, 0.0), (0.0, 1.0), (1.0, 0.0), (1.0, 1.0)) v(label, prediction))
SELECT c.label, c.prediction, CAST(count(p.score) AS BIGINT) AS n
FROM cells c LEFT JOIN p ON c.label = p.label AND c.prediction = p.prediction
GROUP BY c.label, c.prediction
