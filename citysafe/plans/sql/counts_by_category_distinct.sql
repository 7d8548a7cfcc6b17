-- Count per category label, each incident once.
SELECT t.newType AS Crime_Type, CAST(COUNT(*) AS BIGINT) AS Crimes_Count
FROM incident_history i JOIN (SELECT DISTINCT newID, newType FROM taxonomy) t ON i.crimeID = t.newID
GROUP BY t.newType
