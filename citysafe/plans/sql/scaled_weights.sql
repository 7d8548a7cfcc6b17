-- Taxonomy weight as a fraction.
SELECT crimeID, newID, CAST(Weight AS DOUBLE) / 10 AS Weight FROM taxonomy
