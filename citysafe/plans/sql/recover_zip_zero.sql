-- Complaints at ZIP 0 that match a borough but for case, Unicode form or spaces at the end.
WITH a AS (SELECT *, nfc_normalize(upper(rtrim(Borough, ' '))) AS k, row_number() OVER () AS ord FROM areas),
c AS (
  SELECT *, nfc_normalize(upper(rtrim(BORO_NM, ' '))) AS k, row_number() OVER () AS id FROM complaints
  WHERE BORO_NM NOT IN (SELECT upper(Borough) FROM areas) AND Latitude IS NOT NULL AND Longitude IS NOT NULL)
SELECT first(c.CMPLNT_NUM), first(c.BORO_NM), first(c.Latitude), first(c.Longitude),
       first(a.Borough ORDER BY dist, ord) AS Borough, first(a.ZIPCode ORDER BY dist, ord) AS ZIPCode
FROM (SELECT c.id, a.ord AS o, sqrt((c.Latitude - a.Latitude) * (c.Latitude - a.Latitude)
                                    + (c.Longitude - a.Longitude) * (c.Longitude - a.Longitude)) AS dist
      FROM c JOIN a ON c.k = a.k) d JOIN c ON c.id = d.id JOIN a ON a.ord = d.o
GROUP BY c.id
