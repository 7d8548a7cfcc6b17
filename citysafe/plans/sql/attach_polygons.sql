-- Every ZIP centroid with each boundary ring of its ZIP.
WITH t AS (SELECT geometry, coordinates, postalcode, regexp_replace(coordinates, ';+$', '') AS s FROM shapes),
u AS (SELECT *, CASE WHEN s = '' THEN []::VARCHAR[] ELSE string_split(s, ';') END AS tok FROM t)
SELECT a.ZIPCode, a.Neighborhood, a.Borough, u.geometry AS type,
       CASE WHEN u.coordinates IS NOT NULL AND len(tok) > 0 AND len(tok) % 2 = 0 THEN
         '[[[' || array_to_string(list_transform(range(0, len(tok) // 2),
                                                 lambda i: '[' || tok[2 * i + 1] || ',' || tok[2 * i + 2] || ']'), ',')
         || ']]]' END AS coordinates
FROM areas a JOIN u ON u.postalcode = a.ZIPCode
