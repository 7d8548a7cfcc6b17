-- Incidents per (category, ZIP), observed pairs only.
SELECT crimeID, ZIPCode, COUNT(*) AS X_n_i
FROM incident_history
GROUP BY crimeID, ZIPCode
