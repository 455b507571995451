-- Accuracy, precision, recall and F1 of class 1 under the fixed scoring rule.
WITH s AS (SELECT a.*, Humidity_pct + 10.0 * (10.0 - Visibility_mi) AS score,
  CAST(CASE WHEN Severity IN (1, 2) THEN 0 ELSE 1 END AS DOUBLE) AS label FROM accidents a
  WHERE Humidity_pct IS NOT NULL AND NOT isnan(Humidity_pct) AND Visibility_mi IS NOT NULL AND NOT isnan(Visibility_mi)),
p AS (SELECT *, CASE WHEN score >= 130 THEN 1.0 ELSE 0.0 END AS prediction FROM s),
c AS (SELECT CAST(count(*) FILTER (WHERE label = 1 AND prediction = 1) AS BIGINT) AS tp,
  CAST(count(*) FILTER (WHERE label = 0 AND prediction = 1) AS BIGINT) AS fp,
  CAST(count(*) FILTER (WHERE label = 1 AND prediction = 0) AS BIGINT) AS fn,
  CAST(count(*) FILTER (WHERE label = 0 AND prediction = 0) AS BIGINT) AS tn FROM p)
SELECT tp + fp + fn + tn AS n, tp, fp, fn, tn, CASE WHEN (tp + fp + fn + tn) = 0 THEN 0.0 ELSE CAST((20000 * CAST(tp + tn AS HUGEINT) + (tp + fp + fn + tn)) // (2 * CAST(tp + fp + fn + tn AS HUGEINT)) AS DOUBLE) / 10000.0 END AS accuracy, CASE WHEN (tp + fp) = 0 THEN 0.0 ELSE CAST((20000 * CAST(tp AS HUGEINT) + (tp + fp)) // (2 * CAST(tp + fp AS HUGEINT)) AS DOUBLE) / 10000.0 END AS precision, CASE WHEN (tp + fn) = 0 THEN 0.0 ELSE CAST((20000 * CAST(tp AS HUGEINT) + (tp + fn)) // (2 * CAST(tp + fn AS HUGEINT)) AS DOUBLE) / 10000.0 END AS recall, CASE WHEN (2 * tp + fp + fn) = 0 THEN 0.0 ELSE CAST((20000 * CAST(2 * tp AS HUGEINT) + (2 * tp + fp + fn)) // (2 * CAST(2 * tp + fp + fn AS HUGEINT)) AS DOUBLE) / 10000.0 END AS f1 FROM c
