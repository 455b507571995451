-- Row and column counts.
SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(46 AS INTEGER) AS n_columns FROM accidents
