-- Weather texts outside the vocabulary, each with the condition it is nearest to, at most two edits away.
WITH gaps AS (SELECT a.Weather_Condition, CAST(count(*) AS BIGINT) AS rows FROM accidents a
  WHERE NOT EXISTS (SELECT 1 FROM weather_groups w WHERE w.condition = a.Weather_Condition) GROUP BY a.Weather_Condition),
plain AS (SELECT *, trim(regexp_replace(translate(Weather_Condition, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[ \t\r\n' || chr(160) || ']+', ' ', 'g')) AS asked FROM gaps),
pairs AS (SELECT p.Weather_Condition, w.condition, w.weather_group,
  levenshtein(p.asked, trim(regexp_replace(translate(w.condition, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' +', ' ', 'g'))) AS edits
  FROM plain p, weather_groups w),
best AS (SELECT * FROM pairs WHERE edits <= 2
  QUALIFY row_number() OVER (PARTITION BY Weather_Condition ORDER BY edits, condition) = 1)
SELECT g.Weather_Condition, g.rows, b.condition AS suggestion, b.weather_group, CAST(b.edits AS INTEGER) AS edits
FROM gaps g LEFT JOIN best b ON b.Weather_Condition = g.Weather_Condition
