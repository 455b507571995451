-- Fold per distinct ID from the fold hash.
SELECT ID, CAST(CAST(concat('0x', substr(md5(concat('fold:599:', CAST(ID AS VARCHAR))), 1, 15)) AS BIGINT) % 3 AS INTEGER) AS fold FROM (SELECT DISTINCT ID FROM accidents)
