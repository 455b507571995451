-- First 19 characters of the start and end text.
SELECT ID, substr(Start_Time, 1, 19) AS start_text, substr(End_Time, 1, 19) AS end_text FROM accidents
