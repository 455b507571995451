-- Exact tie-aware AUC of the fixed score, from per-score counts.
WITH s AS (SELECT a.*, Humidity_pct + 10.0 * (10.0 - Visibility_mi) AS score,
  CAST(CASE WHEN Severity IN (1, 2) THEN 0 ELSE 1 END AS DOUBLE) AS label FROM accidents a
  WHERE Humidity_pct IS NOT NULL AND NOT isnan(Humidity_pct) AND Visibility_mi IS NOT NULL AND NOT isnan(Visibility_mi)),
p AS (SELECT *, CASE WHEN score >= 130 THEN 1.0 ELSE 0.0 END AS prediction FROM s),
g AS (SELECT score, CAST(count(*) FILTER (WHERE label = 1) AS HUGEINT) AS pos,
             CAST(count(*) FILTER (WHERE label = 0) AS HUGEINT) AS neg FROM p GROUP BY score),
c AS (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g),
t AS (SELECT sum(pos * (2 * below + neg)) AS u2, sum(pos) AS P, sum(neg) AS N FROM c)
SELECT CASE WHEN P > 0 AND N > 0 THEN CAST(u2 AS DOUBLE) / CAST(2 * P * N AS DOUBLE) END AS auc,
       CAST(coalesce(P, 0) AS BIGINT) AS positives, CAST(coalesce(N, 0) AS BIGINT) AS negatives FROM t
