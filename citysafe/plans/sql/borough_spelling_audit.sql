-- Every borough spelling, its rows, and whether centroids carry it.
SELECT BORO_NM, CAST(COUNT(*) AS BIGINT) AS rows,
       COALESCE(BORO_NM IN (SELECT upper(Borough) FROM areas), false) AS matches
FROM complaints
GROUP BY BORO_NM
