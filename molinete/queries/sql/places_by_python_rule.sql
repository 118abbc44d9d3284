WITH spoken AS (
    SELECT name, string_split(
        folded.regexp_replace('[^a-z0-9]', '', 'g').replace('ch', 'C').replace('h', '')
              .regexp_replace('g([ei])', 'j\1', 'g').regexp_replace('gu([ei])', 'g\1', 'g')
              .regexp_replace('c([ei])', 's\1', 'g').regexp_replace('qu|[cq]', 'k', 'g')
              .regexp_replace('ll|y', 'i', 'g').replace('x', 'ks').translate('zvw', 'sbb'),
        '') AS letters
    FROM names
),
sounds AS (
    SELECT name, array_to_string(list_filter(letters, lambda letter, i:
               letter NOT BETWEEN 'a' AND 'z' OR letter IS DISTINCT FROM letters[i - 1]), '') AS key
    FROM spoken
)
SELECT provincia, municipio, p.key AS prov_key, m.key AS muni_key, count(*) AS n_rows,
       count(*) OVER (PARTITION BY p.key, m.key) AS spellings
FROM ridership_raw
LEFT JOIN sounds p ON p.name = provincia
LEFT JOIN sounds m ON m.name = municipio
GROUP BY provincia, municipio, p.key, m.key
