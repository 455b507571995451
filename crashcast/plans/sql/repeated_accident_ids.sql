-- IDs held by more than one row.
SELECT ID, CAST(count(*) AS BIGINT) AS copies FROM accidents GROUP BY ID HAVING count(*) > 1
