-- Raw codes the taxonomy cannot recode.
SELECT KY_CD, CAST(COUNT(*) AS BIGINT) AS complaints,
       COALESCE(KY_CD IN (SELECT newID FROM taxonomy), false) AS isCategoryId
FROM complaints
WHERE KY_CD IS NULL OR KY_CD NOT IN (SELECT crimeID FROM taxonomy)
GROUP BY KY_CD
