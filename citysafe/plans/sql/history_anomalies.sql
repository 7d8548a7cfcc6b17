-- Suspicious incident rows per kind of problem.
WITH f AS (
  SELECT ZIPCode = 0 AS zip_zero,
         ZIPCode <> 0 AND ZIPCode NOT IN (SELECT ZIPCode FROM areas) AS zip_unknown,
         crimeID NOT IN (SELECT newID FROM taxonomy) AS category_unknown,
         crimeID NOT IN (SELECT newID FROM taxonomy) AND crimeID IN (SELECT crimeID FROM taxonomy) AS raw_code,
         Latitude IS NULL OR Longitude IS NULL AS point_null
  FROM incident_history),
g AS (SELECT COUNT(*) - 1 AS extra FROM incident_history GROUP BY crimeID, Latitude, Longitude, ZIPCode),
t AS (
  SELECT 'zip_zero' AS problem, COUNT(*) FILTER (WHERE zip_zero) AS rows FROM f
  UNION ALL SELECT 'zip_unknown', COUNT(*) FILTER (WHERE zip_unknown) FROM f
  UNION ALL SELECT 'category_unknown', COUNT(*) FILTER (WHERE category_unknown) FROM f
  UNION ALL SELECT 'raw_code', COUNT(*) FILTER (WHERE raw_code) FROM f
  UNION ALL SELECT 'point_null', COUNT(*) FILTER (WHERE point_null) FROM f
  UNION ALL SELECT 'repeat', SUM(extra) FROM g)
SELECT problem, CAST(rows AS BIGINT) AS rows FROM t WHERE rows > 0
