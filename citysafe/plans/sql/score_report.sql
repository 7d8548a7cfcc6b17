-- Scored ZIPs with area attributes and every boundary ring of the ZIP.
WITH cells AS (SELECT crimeID, ZIPCode, COUNT(*) AS x FROM incident_history GROUP BY crimeID, ZIPCode),
b AS (SELECT *, MIN(x) OVER (PARTITION BY crimeID) AS lo, MAX(x) OVER (PARTITION BY crimeID) AS hi FROM cells),
s AS (
  SELECT b.ZIPCode,
         (1 - SUM(CAST(b.x - b.lo AS DOUBLE) / NULLIF(b.hi - b.lo, 0) * (CAST(t.Weight AS DOUBLE) / 10)) / COUNT(*)) * 100
           AS Safety_Score
  FROM b JOIN taxonomy t ON b.crimeID = t.newID
  GROUP BY b.ZIPCode),
r AS (SELECT geometry, coordinates, postalcode, regexp_replace(coordinates, ';+$', '') AS rs FROM shapes),
u AS (SELECT *, CASE WHEN rs = '' THEN []::VARCHAR[] ELSE string_split(rs, ';') END AS tok FROM r)
SELECT s.ZIPCode, s.Safety_Score, a.Latitude, a.Longitude, a.Neighborhood, a.Borough, u.geometry AS type,
       CASE WHEN u.coordinates IS NOT NULL AND len(tok) > 0 AND len(tok) % 2 = 0 THEN
         '[[[' || array_to_string(list_transform(range(0, len(tok) // 2),
                                                 lambda i: '[' || tok[2 * i + 1] || ',' || tok[2 * i + 2] || ']'), ',')
         || ']]]' END AS coordinates
FROM s JOIN areas a ON s.ZIPCode = a.ZIPCode JOIN u ON u.postalcode = s.ZIPCode
