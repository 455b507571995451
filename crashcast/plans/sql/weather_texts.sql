-- Distinct weather texts, null included.
SELECT DISTINCT Weather_Condition FROM accidents
