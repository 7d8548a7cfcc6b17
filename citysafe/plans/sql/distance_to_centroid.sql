-- Distance from each placed complaint to its centroid.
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
    ON loc.BORO_NM = best.BORO_NM AND loc.Latitude = best.Latitude AND loc.Longitude = best.Longitude)
SELECT CMPLNT_NUM, ZIPCode, distance FROM placed WHERE ZIPCode <> 0
