-- Incident x taxonomy rows x areas row.
SELECT i.crimeID, t.newType, i.ZIPCode, a.Neighborhood, a.Borough
FROM incident_history i JOIN taxonomy t ON i.crimeID = t.newID JOIN areas a ON a.ZIPCode = i.ZIPCode
