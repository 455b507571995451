-- Rows per binary label.
SELECT CAST(CASE WHEN Severity IN (1, 2) THEN 0 ELSE 1 END AS INTEGER) AS Severity_Binary, CAST(count(*) AS BIGINT) AS count FROM accidents GROUP BY 1
