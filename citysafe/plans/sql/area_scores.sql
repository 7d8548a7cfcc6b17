-- ZIP safety score over the incident history, every taxonomy row a term.
WITH cells AS (SELECT crimeID, ZIPCode, COUNT(*) AS x FROM incident_history GROUP BY crimeID, ZIPCode),
b AS (SELECT *, MIN(x) OVER (PARTITION BY crimeID) AS lo, MAX(x) OVER (PARTITION BY crimeID) AS hi FROM cells)
SELECT b.ZIPCode,
       (1 - SUM(CAST(b.x - b.lo AS DOUBLE) / NULLIF(b.hi - b.lo, 0) * (CAST(t.Weight AS DOUBLE) / 10)) / COUNT(*)) * 100
         AS Safety_Score
FROM b JOIN taxonomy t ON b.crimeID = t.newID
GROUP BY b.ZIPCode
