-- One row per (cell, taxonomy row of its category).
WITH cells AS (SELECT crimeID, ZIPCode, COUNT(*) AS x FROM incident_history GROUP BY crimeID, ZIPCode),
b AS (SELECT *, MIN(x) OVER (PARTITION BY crimeID) AS lo, MAX(x) OVER (PARTITION BY crimeID) AS hi FROM cells)
SELECT b.crimeID, CAST(t.Weight AS DOUBLE) / 10 AS Weight, b.x AS X_n_i, b.hi AS max_X_n, b.lo AS min_X_n, b.ZIPCode
FROM b JOIN taxonomy t ON b.crimeID = t.newID
