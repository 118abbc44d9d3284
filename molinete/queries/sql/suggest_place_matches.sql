WITH official AS (SELECT DISTINCT prov, muni FROM gazetteer),
misspelt AS (
    SELECT prov, muni FROM rides WHERE prov IS NOT NULL AND muni IS NOT NULL
    EXCEPT SELECT * FROM official
),
-- DuckDB measures edits in bytes, so ø, which folding keeps, stands in as a single one.
pairs AS (
    SELECT prov, m.muni, o.muni AS suggestion,
           levenshtein(replace(m.muni, 'ø', '~'), replace(o.muni, 'ø', '~'))::INT AS distance
    FROM misspelt m JOIN official o USING (prov)
)
SELECT prov AS provincia, muni AS municipio, suggestion, distance
FROM misspelt LEFT JOIN (SELECT * FROM pairs WHERE distance <= 2) USING (prov, muni)
QUALIFY row_number() OVER (PARTITION BY prov, muni ORDER BY distance, suggestion) = 1
