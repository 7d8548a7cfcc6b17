-- Score range of each quantile class.
WITH cells AS (SELECT crimeID, ZIPCode, COUNT(*) AS x FROM incident_history GROUP BY crimeID, ZIPCode),
b AS (SELECT *, MIN(x) OVER (PARTITION BY crimeID) AS lo, MAX(x) OVER (PARTITION BY crimeID) AS hi FROM cells),
s AS (
  SELECT b.ZIPCode,
         (1 - SUM(CAST(b.x - b.lo AS DOUBLE) / NULLIF(b.hi - b.lo, 0) * (CAST(t.Weight AS DOUBLE) / 10)) / COUNT(*)) * 100
           AS Safety_Score
  FROM b JOIN taxonomy t ON b.crimeID = t.newID
  GROUP BY b.ZIPCode),
v AS (SELECT s.ZIPCode, s.Safety_Score FROM s JOIN areas a ON s.ZIPCode = a.ZIPCode JOIN shapes sh ON sh.postalcode = s.ZIPCode),
q AS (SELECT quantile_cont(Safety_Score, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]) AS bounds,
             MIN(Safety_Score) AS least
      FROM v WHERE Safety_Score IS NOT NULL),
d AS (SELECT DISTINCT unnest(bounds) AS upper FROM q WHERE bounds IS NOT NULL),
k AS (SELECT CAST(row_number() OVER (ORDER BY upper) - 1 AS INTEGER) AS class, upper FROM d)
SELECT k.class, CASE WHEN k.class = 0 THEN q.least ELSE p.upper END AS lower, k.upper
FROM k CROSS JOIN q LEFT JOIN k p ON p.class = k.class - 1
