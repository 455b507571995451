-- Majority (severity 1, 2) and minority (3, 4) rows.
SELECT ID, Severity, CASE WHEN Severity IN (1, 2) THEN 'majority' ELSE 'minority' END AS class_side
FROM accidents WHERE Severity IN (1, 2, 3, 4)
