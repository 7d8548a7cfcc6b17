-- Every scored ZIP from current complaints, safest first.
WITH a AS (SELECT *, upper(Borough) AS k, row_number() OVER () - 1 AS ord FROM areas),
loc AS (SELECT * FROM complaints WHERE BORO_NM IS NOT NULL AND Latitude IS NOT NULL),
pts AS (SELECT DISTINCT BORO_NM, Latitude, Longitude FROM loc WHERE Longitude IS NOT NULL),
pd AS (
  SELECT p.BORO_NM, p.Latitude, p.Longitude, a.ZIPCode, a.Neighborhood, a.ord,
         sqrt((p.Latitude - a.Latitude) * (p.Latitude - a.Latitude)
              + (p.Longitude - a.Longitude) * (p.Longitude - a.Longitude)) AS dist
  FROM pts p JOIN a ON p.BORO_NM = a.k),
best AS (
  SELECT BORO_NM, Latitude, Longitude,
         first(ZIPCode ORDER BY dist, ord) AS zip, first(Neighborhood ORDER BY dist, ord) AS nb,
         min(dist) AS dist
  FROM pd GROUP BY BORO_NM, Latitude, Longitude),
placed AS (
  SELECT loc.*, COALESCE(best.zip, 0) AS ZIPCode, best.nb AS Neighborhood, best.dist AS distance
  FROM loc LEFT JOIN best
    ON loc.BORO_NM = best.BORO_NM AND loc.Latitude = best.Latitude AND loc.Longitude = best.Longitude),
incidents AS (
  SELECT t.newID AS crimeID, p.Latitude, p.Longitude, p.ZIPCode, p.RPT_DT
  FROM placed p JOIN taxonomy t ON p.KY_CD = t.crimeID),
cells AS (SELECT crimeID, ZIPCode, COUNT(*) AS x FROM incidents GROUP BY crimeID, ZIPCode),
b AS (SELECT *, MIN(x) OVER (PARTITION BY crimeID) AS lo, MAX(x) OVER (PARTITION BY crimeID) AS hi FROM cells),
s AS (
  SELECT b.ZIPCode,
         (1 - SUM(CAST(b.x - b.lo AS DOUBLE) / NULLIF(b.hi - b.lo, 0) * (CAST(t.Weight AS DOUBLE) / 10)) / COUNT(*)) * 100
           AS Safety_Score
  FROM b JOIN taxonomy t ON b.crimeID = t.newID
  GROUP BY b.ZIPCode)
SELECT s.ZIPCode, s.Safety_Score, ar.Neighborhood, ar.Borough,
       CAST(row_number() OVER (ORDER BY s.Safety_Score DESC NULLS LAST, s.ZIPCode) AS INTEGER) AS position
FROM s JOIN areas ar ON s.ZIPCode = ar.ZIPCode
