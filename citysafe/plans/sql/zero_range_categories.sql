-- Categories whose cells all hold one count.
WITH cells AS (SELECT crimeID, ZIPCode, COUNT(*) AS x FROM incident_history GROUP BY crimeID, ZIPCode)
SELECT crimeID, COUNT(*) AS cells, MIN(x) AS X_n_i
FROM cells
GROUP BY crimeID
HAVING MIN(x) = MAX(x)
