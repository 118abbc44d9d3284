WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM rides)
SELECT 'none' AS normalizer, count(*) AS matches, count(DISTINCT row_no) AS rows_matched
FROM numbered JOIN stored USING (fecha, provincia, municipio)
UNION ALL
SELECT 'sql', count(*), count(DISTINCT row_no)
FROM numbered JOIN stored USING (fecha, prov_sql, muni_sql)
UNION ALL
SELECT 'spanish', count(*), count(DISTINCT row_no)
FROM numbered JOIN stored USING (fecha, prov_spanish, muni_spanish)
UNION ALL
SELECT 'folded', count(*), count(DISTINCT row_no)
FROM numbered JOIN stored USING (fecha, prov, muni)
