-- Each cell's place within its category's range; NULL for a zero range.
WITH cells AS (SELECT crimeID, ZIPCode, COUNT(*) AS x FROM incident_history GROUP BY crimeID, ZIPCode),
b AS (SELECT *, MIN(x) OVER (PARTITION BY crimeID) AS lo, MAX(x) OVER (PARTITION BY crimeID) AS hi FROM cells)
SELECT crimeID, ZIPCode, x AS X_n_i, CAST(x - lo AS DOUBLE) / NULLIF(hi - lo, 0) AS norm
FROM b
