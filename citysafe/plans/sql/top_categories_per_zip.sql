-- Three most frequent categories per known ZIP.
WITH c AS (
  SELECT i.ZIPCode, i.crimeID, COUNT(*) AS n
  FROM incident_history i
  WHERE i.ZIPCode IN (SELECT ZIPCode FROM areas) AND i.crimeID IN (SELECT newID FROM taxonomy)
  GROUP BY i.ZIPCode, i.crimeID),
r AS (SELECT *, row_number() OVER (PARTITION BY ZIPCode ORDER BY n DESC, crimeID) AS rk FROM c)
SELECT r.ZIPCode, CAST(r.rk AS INTEGER) AS rank, r.crimeID, t.newType AS Crime_Type, CAST(r.n AS BIGINT) AS Crimes_Count
FROM r JOIN (SELECT DISTINCT newID, newType FROM taxonomy) t ON r.crimeID = t.newID
WHERE r.rk <= 3
