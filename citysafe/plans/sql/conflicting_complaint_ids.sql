-- Complaint numbers with differing rows.
WITH v AS (SELECT DISTINCT * FROM complaints)
SELECT CMPLNT_NUM, CAST(COUNT(*) AS BIGINT) AS versions,
       list_sort(list_distinct(list(KY_CD) FILTER (WHERE KY_CD IS NOT NULL))) AS codes,
       MIN(RPT_DT) AS firstReport, MAX(RPT_DT) AS lastReport
FROM v
GROUP BY CMPLNT_NUM
HAVING COUNT(*) >= 2
