-- Incidents that follow another of their category close by within 14 days.
WITH i AS (
  SELECT t.newID AS crimeID, c.CMPLNT_NUM AS num, c.CMPLNT_FR_DT AS at, c.Latitude AS y, c.Longitude AS x
  FROM complaints c JOIN taxonomy t ON c.KY_CD = t.crimeID
  WHERE c.BORO_NM IS NOT NULL AND c.Latitude IS NOT NULL AND c.Longitude IS NOT NULL AND c.CMPLNT_FR_DT IS NOT NULL),
judged AS (
  SELECT i.crimeID, EXISTS (
    SELECT 1 FROM i j
    WHERE j.crimeID = i.crimeID AND j.num <> i.num AND j.at < i.at AND j.at >= i.at - INTERVAL 336 HOUR
      AND sqrt((i.y - j.y) * (i.y - j.y) + (i.x - j.x) * (i.x - j.x)) <= 0.002) AS near
  FROM i)
SELECT crimeID, COUNT(*) AS incidents, COUNT(*) FILTER (near) AS near_repeats,
       CAST(COUNT(*) FILTER (near) AS DOUBLE) / COUNT(*) AS share
FROM judged GROUP BY crimeID
