-- Cells and ratios of class 1 when the fixed score counts as 1 from each of its distinct values up.
WITH s AS (SELECT Humidity_pct + 10.0 * (10.0 - Visibility_mi) AS score, coalesce(Severity NOT IN (1, 2), true) AS severe
  FROM accidents
  WHERE Humidity_pct IS NOT NULL AND NOT isnan(Humidity_pct) AND Visibility_mi IS NOT NULL AND NOT isnan(Visibility_mi)),
t AS (SELECT DISTINCT score AS threshold FROM s),
c AS (SELECT threshold, count(*) FILTER (WHERE severe AND score >= threshold) AS tp,
  count(*) FILTER (WHERE NOT severe AND score >= threshold) AS fp,
  count(*) FILTER (WHERE severe AND score < threshold) AS fn,
  count(*) FILTER (WHERE NOT severe AND score < threshold) AS tn FROM t, s GROUP BY threshold)
SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE ((20000 * tp + tp + fp) // (2 * (tp + fp))) / 10000.0 END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE ((20000 * tp + tp + fn) // (2 * (tp + fn))) / 10000.0 END AS recall,
  CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE ((40000 * tp + 2 * tp + fp + fn) // (2 * (2 * tp + fp + fn))) / 10000.0 END AS f1
FROM c
