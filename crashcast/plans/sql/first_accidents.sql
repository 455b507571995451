-- First five rows by ID.
SELECT * FROM accidents ORDER BY ID LIMIT 5
