-- Boundary rows whose ring cannot become numbers, with the first reason.
WITH t AS (SELECT postalcode, geometry, coordinates, regexp_replace(coordinates, ';+$', '') AS s FROM shapes),
u AS (SELECT *, CASE WHEN s = '' THEN []::VARCHAR[]
                     ELSE list_transform(string_split(s, ';'), lambda x: trim(x)) END AS tok FROM t),
r AS (
  SELECT postalcode, geometry,
         CASE WHEN coordinates IS NULL THEN 'null'
              WHEN len(tok) = 0 THEN 'empty'
              WHEN len(tok) % 2 = 1 THEN 'odd'
              WHEN len(list_filter(tok, lambda x: NOT regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) > 0
                THEN 'not_number' END AS reason
  FROM u)
SELECT * FROM r WHERE reason IS NOT NULL
