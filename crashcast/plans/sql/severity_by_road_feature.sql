-- Severe share per road-feature flag and value over severities 1 to 4.
WITH p AS (
SELECT 'Amenity' AS feature, Amenity AS present, Severity FROM accidents WHERE Severity IN (1, 2, 3, 4)
UNION ALL
SELECT 'Bump' AS feature, Bump AS present, Severity FROM accidents WHERE Severity IN (1, 2, 3, 4)
UNION ALL
SELECT 'Crossing' AS feature, Crossing AS present, Severity FROM accidents WHERE Severity IN (1, 2, 3, 4)
UNION ALL
SELECT 'Give_Way' AS feature, Give_Way AS present, Severity FROM accidents WHERE Severity IN (1, 2, 3, 4)
UNION ALL
SELECT 'Junction' AS feature, Junction AS present, Severity FROM accidents WHERE Severity IN (1, 2, 3, 4)
UNION ALL
SELECT 'No_Exit' AS feature, No_Exit AS present, Severity FROM accidents WHERE Severity IN (1, 2, 3, 4)
UNION ALL
SELECT 'Railway' AS feature, Railway AS present, Severity FROM accidents WHERE Severity IN (1, 2, 3, 4)
UNION ALL
SELECT 'Roundabout' AS feature, Roundabout AS present, Severity FROM accidents WHERE Severity IN (1, 2, 3, 4)
UNION ALL
SELECT 'Station' AS feature, Station AS present, Severity FROM accidents WHERE Severity IN (1, 2, 3, 4)
UNION ALL
SELECT 'Stop' AS feature, Stop AS present, Severity FROM accidents WHERE Severity IN (1, 2, 3, 4)
UNION ALL
SELECT 'Traffic_Calming' AS feature, Traffic_Calming AS present, Severity FROM accidents WHERE Severity IN (1, 2, 3, 4)
UNION ALL
SELECT 'Traffic_Signal' AS feature, Traffic_Signal AS present, Severity FROM accidents WHERE Severity IN (1, 2, 3, 4)
UNION ALL
SELECT 'Turning_Loop' AS feature, Turning_Loop AS present, Severity FROM accidents WHERE Severity IN (1, 2, 3, 4))
SELECT feature, present, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE Severity IN (3, 4)) AS BIGINT) AS severe,
       CAST(count(*) FILTER (WHERE Severity IN (3, 4)) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS severe_share
FROM p GROUP BY feature, present
