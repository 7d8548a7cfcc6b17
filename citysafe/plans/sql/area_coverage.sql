-- Per centroid: rings, incidents, scored.
SELECT a.ZIPCode,
       CAST((SELECT COUNT(*) FROM shapes s WHERE s.postalcode = a.ZIPCode) AS BIGINT) AS rings,
       CAST((SELECT COUNT(*) FROM incident_history i WHERE i.ZIPCode = a.ZIPCode) AS BIGINT) AS incidents,
       EXISTS (SELECT 1 FROM incident_history i JOIN taxonomy t ON i.crimeID = t.newID WHERE i.ZIPCode = a.ZIPCode) AS scored
FROM areas a
