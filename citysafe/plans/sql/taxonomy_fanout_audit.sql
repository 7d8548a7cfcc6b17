-- Taxonomy rows, label and weight agreement per category.
SELECT t.newID, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(DISTINCT newType) AS BIGINT) AS labels,
       CAST(COUNT(DISTINCT Weight) AS BIGINT) AS weights, list_sort(list(crimeID)) AS codes,
       EXISTS (SELECT 1 FROM taxonomy o WHERE o.crimeID = t.newID AND o.newID <> t.newID) AS codeClash
FROM taxonomy t
GROUP BY t.newID
