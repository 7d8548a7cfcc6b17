-- Incidents per category and month so far, and how many to expect by the growth of older months.
WITH ends AS (
  SELECT min(year(RPT_DT) * 12 + month(RPT_DT) - 1) AS f, max(year(RPT_DT) * 12 + month(RPT_DT) - 1) AS l FROM complaints),
incidents AS (
  SELECT t.newID AS c, year(CMPLNT_FR_DT) * 12 + month(CMPLNT_FR_DT) - 1 AS i, year(RPT_DT) * 12 + month(RPT_DT) - 1 AS r
  FROM complaints JOIN taxonomy t ON KY_CD = t.crimeID
  WHERE BORO_NM IS NOT NULL AND Latitude IS NOT NULL AND CMPLNT_FR_DT IS NOT NULL),
months AS (SELECT DISTINCT c, i, l - i AS age FROM incidents, ends WHERE i BETWEEN f AND l),
steps AS (SELECT c, i, age, unnest(range(age + 1)) AS k FROM months),
known AS (
  SELECT s.c, s.i, s.age, s.k, count(*) FILTER (WHERE n.r <= s.i + s.k) AS n,
         count(*) FILTER (WHERE n.r <= s.i + s.k - 1) AS before
  FROM steps s JOIN incidents n ON n.c = s.c AND n.i = s.i GROUP BY ALL),
growth AS (
  SELECT c, k, CASE WHEN sum(before) = 0 THEN 1 ELSE sum(n) / sum(before) END AS g FROM known WHERE k > 0 GROUP BY c, k)
SELECT n.c AS crimeID, make_date(n.i // 12, n.i % 12 + 1, 1) AS month, n.n AS reported,
       n.n * coalesce((SELECT product(g) FROM growth g WHERE g.c = n.c AND g.k > n.age), 1) AS expected
FROM known n WHERE n.k = n.age AND n.n > 0
