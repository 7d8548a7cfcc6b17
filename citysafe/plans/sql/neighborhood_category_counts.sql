-- Incidents per (neighborhood, category label), each once.
SELECT a.Neighborhood, t.newType AS Crime_Type, CAST(COUNT(*) AS BIGINT) AS Crimes_Count
FROM incident_history i
JOIN (SELECT DISTINCT newID, newType FROM taxonomy) t ON i.crimeID = t.newID
JOIN areas a ON a.ZIPCode = i.ZIPCode
GROUP BY a.Neighborhood, t.newType
