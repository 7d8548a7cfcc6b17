-- Category counts from least to most frequent.
WITH c AS (
  SELECT t.newType AS Crime_Type, CAST(COUNT(*) AS BIGINT) AS Crimes_Count
  FROM incident_history i JOIN taxonomy t ON i.crimeID = t.newID
  GROUP BY t.newType)
SELECT CAST(row_number() OVER (ORDER BY Crimes_Count, Crime_Type) AS INTEGER) AS position, Crime_Type, Crimes_Count
FROM c
