-- Binary severity label of every accident row.
SELECT ID, Severity, CAST(CASE WHEN Severity IN (1, 2) THEN 0 ELSE 1 END AS INTEGER) AS Severity_Binary FROM accidents
