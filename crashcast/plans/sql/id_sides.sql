-- Side per distinct ID from the split hash.
SELECT ID, CASE WHEN CAST(concat('0x', substr(md5(concat('split:599:', CAST(ID AS VARCHAR))), 1, 15)) AS BIGINT) % 10000 < 8000 THEN 'train' ELSE 'test' END AS side
FROM (SELECT DISTINCT ID FROM accidents)
