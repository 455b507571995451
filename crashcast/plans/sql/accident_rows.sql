-- Every accident row, as a written and re-read CSV folder must give back.
SELECT * FROM accidents
