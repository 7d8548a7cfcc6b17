-- Boundary rows with the ring rewritten as nested JSON array text.
WITH t AS (SELECT postalcode, geometry, coordinates, regexp_replace(coordinates, ';+$', '') AS s FROM shapes),
u AS (SELECT *, CASE WHEN s = '' THEN []::VARCHAR[] ELSE string_split(s, ';') END AS tok FROM t)
SELECT postalcode, geometry,
       CASE WHEN coordinates IS NOT NULL AND len(tok) > 0 AND len(tok) % 2 = 0 THEN
         '[[[' || array_to_string(list_transform(range(0, len(tok) // 2),
                                                 lambda i: '[' || tok[2 * i + 1] || ',' || tok[2 * i + 2] || ']'), ',')
         || ']]]' END AS coordinates
FROM u
