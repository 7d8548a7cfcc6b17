-- Each incident with every taxonomy row of its category.
SELECT i.crimeID, t.newType, t.Weight, i.ZIPCode
FROM incident_history i JOIN taxonomy t ON i.crimeID = t.newID
