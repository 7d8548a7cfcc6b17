-- Count per category label, once per taxonomy row of the category.
SELECT t.newType AS Crime_Type, CAST(COUNT(*) AS BIGINT) AS Crimes_Count
FROM incident_history i JOIN taxonomy t ON i.crimeID = t.newID
GROUP BY t.newType
