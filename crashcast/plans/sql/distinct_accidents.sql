-- One row per ID (copies are identical).
SELECT DISTINCT ON (ID) * FROM accidents
