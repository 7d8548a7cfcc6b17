-- Each centroid with its upper-cased borough key.
SELECT ZIPCode, Borough, upper(Borough) AS BoroughKey FROM areas
