-- Weeks with far more incidents than the twelve before, for each ZIP.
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
w AS (
  SELECT ZIPCode, CAST(date_trunc('week', RPT_DT AT TIME ZONE 'UTC') AS DATE) AS week, COUNT(*) AS n
  FROM incidents WHERE ZIPCode IN (SELECT ZIPCode FROM areas) GROUP BY 1, 2),
calendar AS (
  SELECT z.ZIPCode, CAST(d.week AS DATE) AS week
  FROM (SELECT DISTINCT ZIPCode FROM areas) z,
       (SELECT unnest(generate_series(MIN(week), MAX(week), INTERVAL 7 DAY)) AS week FROM w) d),
f AS (SELECT c.ZIPCode, c.week, CAST(COALESCE(w.n, 0) AS HUGEINT) AS n FROM calendar c LEFT JOIN w ON c.ZIPCode = w.ZIPCode AND c.week = w.week),
b AS (
  SELECT *, COUNT(*) OVER p AS k, SUM(n) OVER p AS s, SUM(n * n) OVER p AS q
  FROM f WINDOW p AS (PARTITION BY ZIPCode ORDER BY week ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING))
SELECT ZIPCode, week, CAST(n AS BIGINT) AS incidents, CAST(s AS DOUBLE) / 12 AS expected,
       CAST(s AS DOUBLE) / 12 + 3 * sqrt(CAST(12 * q - s * s AS DOUBLE)) / 12 AS upper
FROM b
WHERE k = 12 AND n >= 5 AND 12 * n > s AND (12 * n - s) * (12 * n - s) > 9 * (12 * q - s * s)
