-- Placeable complaints that fall to ZIP 0, per borough text.
SELECT BORO_NM, CAST(COUNT(*) AS BIGINT) AS complaints
FROM complaints
WHERE BORO_NM IS NOT NULL AND Latitude IS NOT NULL
  AND (Longitude IS NULL OR BORO_NM NOT IN (SELECT upper(Borough) FROM areas))
GROUP BY BORO_NM
