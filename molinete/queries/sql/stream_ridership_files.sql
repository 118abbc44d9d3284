SELECT lower(strip_accents(regexp_replace(provincia, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')))
           AS provincia,
       date_trunc('month', fecha)::DATE AS month, count(*) AS n_rows, sum(cantidad)::BIGINT AS trips
FROM delivered
WHERE fecha IS NOT NULL AND cantidad IS NOT NULL
  AND file_id IN (SELECT min(file_id) FROM ridership_files GROUP BY csv_text)
GROUP BY 1, 2
