-- The six complaint columns scoring uses.
SELECT CMPLNT_NUM AS ID, KY_CD AS crimeID, OFNS_DESC AS crimeType, BORO_NM AS Borough, Latitude, Longitude FROM complaints
