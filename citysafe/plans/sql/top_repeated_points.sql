-- The twenty most shared coordinates.
WITH p AS (SELECT Latitude, Longitude FROM complaints WHERE Latitude IS NOT NULL AND Longitude IS NOT NULL),
c AS (SELECT Latitude, Longitude, COUNT(*) AS complaints FROM p GROUP BY Latitude, Longitude),
r AS (SELECT *, row_number() OVER (ORDER BY complaints DESC, Latitude, Longitude) AS rk FROM c)
SELECT CAST(rk AS INTEGER) AS rank, Latitude, Longitude, CAST(complaints AS BIGINT) AS complaints,
       CAST(complaints AS DOUBLE) / (SELECT COUNT(*) FROM p) AS share
FROM r WHERE rk <= 20
