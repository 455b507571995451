-- Weather texts outside the vocabulary, with their row counts.
SELECT a.Weather_Condition, CAST(count(*) AS BIGINT) AS rows FROM accidents a
WHERE NOT EXISTS (SELECT 1 FROM weather_groups w WHERE w.condition = a.Weather_Condition)
GROUP BY a.Weather_Condition
