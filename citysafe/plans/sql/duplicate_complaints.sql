-- Complaint rows occurring more than once.
SELECT CMPLNT_NUM, CMPLNT_FR_DT, RPT_DT, KY_CD, OFNS_DESC, LAW_CAT_CD, BORO_NM, ADDR_PCT_CD, Latitude, Longitude,
       CAST(COUNT(*) AS BIGINT) AS copies
FROM complaints
GROUP BY ALL
HAVING COUNT(*) >= 2
