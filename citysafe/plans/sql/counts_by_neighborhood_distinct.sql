-- Count per neighborhood name, each incident once.
SELECT a.Neighborhood, CAST(COUNT(*) AS BIGINT) AS Crimes_Count
FROM incident_history i JOIN areas a ON a.ZIPCode = i.ZIPCode
WHERE i.crimeID IN (SELECT newID FROM taxonomy)
GROUP BY a.Neighborhood
