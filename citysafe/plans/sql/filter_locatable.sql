-- Complaints that can be placed: borough and latitude present.
SELECT * FROM complaints WHERE BORO_NM IS NOT NULL AND Latitude IS NOT NULL
