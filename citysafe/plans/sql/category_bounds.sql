-- Least and greatest per-ZIP count of each category.
WITH cells AS (SELECT crimeID, ZIPCode, COUNT(*) AS x FROM incident_history GROUP BY crimeID, ZIPCode)
SELECT crimeID, MIN(x) AS min_X_n, MAX(x) AS max_X_n
FROM cells
GROUP BY crimeID
