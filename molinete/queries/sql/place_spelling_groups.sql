WITH RECURSIVE places AS (
    SELECT DISTINCT p.folded AS prov, m.folded AS muni
    FROM (SELECT provincia, municipio FROM ridership_raw
          UNION SELECT provincia, municipio FROM weather_stored
          UNION SELECT provincia, municipio FROM weather_lookups)
    JOIN names p ON p.name = provincia
    JOIN names m ON m.name = municipio
),
-- DuckDB measures edits in bytes, so ø, which folding keeps, stands in as a single one.
links AS MATERIALIZED (
    SELECT prov, a.muni, b.muni AS other
    FROM places a JOIN places b USING (prov)
    WHERE levenshtein(replace(a.muni, 'ø', '~'), replace(b.muni, 'ø', '~')) <= 2
),
reach AS (
    SELECT * FROM links
    UNION
    SELECT r.prov, r.muni, l.other FROM reach r JOIN links l ON l.prov = r.prov AND l.muni = r.other
)
SELECT prov AS provincia, muni AS municipio, min(other) AS group_name, count(*) AS group_size
FROM reach
GROUP BY ALL
