-- Distinct complaint points whose nearest centroids tie exactly.
WITH a AS (SELECT *, upper(Borough) AS k, row_number() OVER () - 1 AS ord FROM areas),
pts AS (SELECT BORO_NM, Latitude, Longitude, COUNT(*) AS rows FROM complaints
        WHERE BORO_NM IS NOT NULL AND Latitude IS NOT NULL AND Longitude IS NOT NULL
        GROUP BY BORO_NM, Latitude, Longitude),
pd AS (
  SELECT p.BORO_NM, p.Latitude, p.Longitude, p.rows, a.ZIPCode, a.ord,
         sqrt((p.Latitude - a.Latitude) * (p.Latitude - a.Latitude)
              + (p.Longitude - a.Longitude) * (p.Longitude - a.Longitude)) AS dist
  FROM pts p JOIN a ON p.BORO_NM = a.k),
m AS (SELECT *, MIN(dist) OVER (PARTITION BY BORO_NM, Latitude, Longitude) AS least FROM pd),
t AS (SELECT BORO_NM, Latitude, Longitude, rows, list(ZIPCode ORDER BY ord) AS tiedZIPs
      FROM m WHERE dist = least GROUP BY BORO_NM, Latitude, Longitude, rows)
SELECT BORO_NM, Latitude, Longitude, tiedZIPs, tiedZIPs[1] AS winner, CAST(rows AS BIGINT) AS rows
FROM t WHERE len(tiedZIPs) >= 2
