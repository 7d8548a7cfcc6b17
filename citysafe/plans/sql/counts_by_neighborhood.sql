-- Count per neighborhood name, once per taxonomy row of the category.
SELECT a.Neighborhood, CAST(COUNT(*) AS BIGINT) AS Crimes_Count
FROM incident_history i JOIN taxonomy t ON i.crimeID = t.newID JOIN areas a ON a.ZIPCode = i.ZIPCode
GROUP BY a.Neighborhood
