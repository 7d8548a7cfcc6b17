-- Safety rank of each ZIP, and its range when one category's weight moves by one; every scenario scored anew.
WITH cells AS (SELECT crimeID, ZIPCode, COUNT(*) AS x FROM incident_history GROUP BY crimeID, ZIPCode),
b AS (SELECT *, MIN(x) OVER (PARTITION BY crimeID) AS lo, MAX(x) OVER (PARTITION BY crimeID) AS hi FROM cells),
scenarios AS (
  SELECT -1 AS moved, 0 AS step
  UNION ALL SELECT DISTINCT newID, s FROM taxonomy, (VALUES (-1), (1)) v(s)),
scores AS (
  SELECT s.moved, s.step, b.ZIPCode,
         (1 - SUM(CAST(b.x - b.lo AS DOUBLE) / NULLIF(b.hi - b.lo, 0)
                  * (t.Weight + CASE WHEN t.newID = s.moved THEN s.step ELSE 0 END) / 10) / COUNT(*)) * 100 AS score
  FROM b JOIN taxonomy t ON b.crimeID = t.newID CROSS JOIN scenarios s
  WHERE b.ZIPCode IN (SELECT ZIPCode FROM areas)
  GROUP BY ALL HAVING score IS NOT NULL),
ranks AS (
  SELECT a.moved, a.step, a.ZIPCode, 1 + COUNT(o.ZIPCode) AS r
  FROM scores a LEFT JOIN scores o ON o.moved = a.moved AND o.step = a.step AND o.score > a.score + 1e-9
  GROUP BY ALL)
SELECT ZIPCode, MAX(r) FILTER (WHERE step = 0) AS rank, MIN(r) AS best, MAX(r) AS worst FROM ranks GROUP BY ZIPCode
