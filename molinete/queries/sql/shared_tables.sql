-- The input tables parsed and keyed, for use by the statements in this folder.
WITH RECURSIVE
pages AS (
    SELECT page_id, listing_id, inicio,
           CASE WHEN json_valid(body) THEN json_transform(body, '{
               "total": "BIGINT",
               "municipios": [{
                   "id": "VARCHAR", "nombre": "VARCHAR", "provincia_id": "VARCHAR",
                   "provincia_nombre": "VARCHAR", "categoria": "VARCHAR",
                   "centroide_lat": "DOUBLE", "centroide_lon": "DOUBLE"}]}') END AS page
    FROM gazetteer_pages
    WHERE http_status = 200 AND json_valid(body)
),
records AS (
    SELECT page_id, listing_id, inicio, generate_subscripts(page.municipios, 1) AS record_no,
           unnest(page.municipios, recursive := true)
    FROM pages
),
all_names AS (
    SELECT DISTINCT unnest([provincia, municipio]) AS name
    FROM (SELECT provincia, municipio FROM ridership_raw
          UNION SELECT provincia, municipio FROM ridership_updates
          UNION SELECT provincia, municipio FROM weather_stored
          UNION SELECT provincia, municipio FROM weather_lookups
          UNION SELECT provincia, municipio FROM capitals
          UNION SELECT NULL, municipio FROM fallback_names
          UNION SELECT provincia_nombre, nombre FROM records)
),
-- DuckDB has no compatibility decomposition, so full-width letters and the no-break space are
-- mapped by hand. That is enough for names in the Latin script.
names AS (
    SELECT name,
           regexp_replace(name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS stripped,
           strip_accents(array_to_string(list_transform(string_split(name, ''), lambda c:
               CASE WHEN unicode(c) BETWEEN 65281 AND 65374 THEN chr(unicode(c) - 65248)
                    WHEN unicode(c) = 160 THEN ' ' ELSE c END), '')) AS unaccented,
           lower(regexp_replace(unaccented, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS folded,
           translate(lower(stripped), 'áéíóúüñ', 'aeiouun') AS spanish,
           lower(trim(translate(name, 'áéíóúüñÑ', 'aeiouunn'))) AS sql_key
    FROM all_names
    WHERE name IS NOT NULL
),
responses AS (
    SELECT * EXCLUDE (parsed), parsed.daily.time AS times,
           parsed.daily.temperature_2m_max AS tmaxs, parsed.daily.temperature_2m_min AS tmins,
           parsed.daily.precipitation_sum AS precips, parsed.daily.windspeed_10m_max AS vientos
    FROM (SELECT *,
                 response_id = max(response_id) OVER (
                     PARTITION BY lat, lon, start_date, end_date, tz) AS is_latest,
                 CASE WHEN json_valid(body) THEN json_transform(body, '{"daily": {
                     "time": ["VARCHAR"],
                     "temperature_2m_max": ["DOUBLE"], "temperature_2m_min": ["DOUBLE"],
                     "precipitation_sum": ["DOUBLE"], "windspeed_10m_max": ["DOUBLE"]}}')
                 END AS parsed
          FROM weather_responses
          WHERE http_status = 200 AND json_valid(body))
),
holiday_records AS (
    SELECT anio, generate_subscripts(list, 1) AS record_no, len(list) AS n_records,
           unnest(list, recursive := true)
    FROM (SELECT anio, CASE WHEN json_valid(body) THEN json_transform(body,
                     '[{"fecha": "VARCHAR", "tipo": "VARCHAR", "nombre": "VARCHAR"}]') END AS list
          FROM holiday_responses
          WHERE http_status = 200)
),
date_pattern AS (
    SELECT '^(\d{4}-\d\d?-\d\d?)([ T]([01]?\d|2[0-4]):[0-5]\d(:([0-5]\d|60)([.,]\d+)?)?'
           || '( ?[AaPp][Mm])?( ?(Z|UTC|[+-]\d\d(:?\d\d)?))?)?$'
),
dates AS (
    SELECT text,
           try_cast(regexp_extract(text, (FROM date_pattern), 1) AS DATE) AS day,
           try_cast(regexp_extract(text, '^\d{4}-\d\d?-\d\d?$') AS DATE) AS exact_day
    FROM (SELECT dia_transporte AS text FROM ridership_raw
          UNION SELECT dia_transporte FROM ridership_updates
          UNION SELECT fecha FROM weather_stored
          UNION SELECT fecha FROM weather_lookups
          UNION SELECT fecha FROM holiday_records
          UNION SELECT unnest(times) FROM responses)
),
rides AS (
    SELECT r.*, d.day AS fecha, d.exact_day, nombre_empresa AS empresa,
           date_trunc('month', d.day)::DATE AS month, p.folded AS prov, m.folded AS muni,
           p.spanish AS prov_spanish, m.spanish AS muni_spanish,
           p.sql_key AS prov_sql, m.sql_key AS muni_sql
    FROM ridership_raw r
    LEFT JOIN dates d ON d.text = dia_transporte
    LEFT JOIN names p ON p.name = provincia
    LEFT JOIN names m ON m.name = municipio
),
-- Ridership as it reads back from CSV, where empty text is null.
landed_rides AS (
    SELECT * REPLACE (nullif(empresa, '') AS empresa, nullif(linea, '') AS linea,
                      nullif(tipo_transporte, '') AS tipo_transporte,
                      nullif(provincia, '') AS provincia, nullif(municipio, '') AS municipio)
    FROM rides
),
messages AS (
    SELECT u.*, d.day AS fecha, nombre_empresa AS empresa, p.folded AS prov, m.folded AS muni
    FROM ridership_updates u
    LEFT JOIN dates d ON d.text = dia_transporte
    LEFT JOIN names p ON p.name = provincia
    LEFT JOIN names m ON m.name = municipio
),
winners AS (
    SELECT *, count(DISTINCT update_id) OVER one_count AS versions
    FROM messages
    WHERE fecha IS NOT NULL
    WINDOW one_count AS (PARTITION BY fecha, empresa, linea, provincia, municipio)
    QUALIFY row_number() OVER (one_count ORDER BY received_at DESC, update_id DESC) = 1
),
revised_rides AS (
    SELECT r.*
    FROM rides r
    ANTI JOIN winners w ON r.fecha = w.fecha
        AND r.empresa IS NOT DISTINCT FROM w.empresa AND r.linea IS NOT DISTINCT FROM w.linea
        AND r.provincia IS NOT DISTINCT FROM w.provincia
        AND r.municipio IS NOT DISTINCT FROM w.municipio
    UNION ALL BY NAME
    SELECT * FROM winners
),
gazetteer AS (
    SELECT r.*, centroide_lat AS lat, centroide_lon AS lon, p.folded AS prov, m.folded AS muni,
           p.spanish AS prov_spanish, m.spanish AS muni_spanish
    FROM records r
    LEFT JOIN names p ON p.name = provincia_nombre
    LEFT JOIN names m ON m.name = nombre
),
centroids AS (
    SELECT DISTINCT prov, muni, lat, lon FROM gazetteer WHERE lat IS NOT NULL AND lon IS NOT NULL
),
points AS (
    SELECT * FROM centroids
    WHERE prov IS NOT NULL AND muni IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY prov, muni ORDER BY lat, lon) = 1
),
capital_points AS (
    SELECT c.provincia, c.municipio, prov, lat, lon
    FROM capitals c
    JOIN names p ON p.name = c.provincia
    JOIN names m ON m.name = c.municipio
    JOIN points ON prov = p.folded AND muni = m.folded
),
spelled AS (SELECT DISTINCT provincia, municipio, prov, muni FROM rides),
fallback_places AS (
    SELECT s.*, folded IS NOT NULL AS listed,
           CASE WHEN listed THEN c.lat ELSE p.lat END AS lat,
           CASE WHEN listed THEN c.lon ELSE p.lon END AS lon
    FROM spelled s
    LEFT JOIN points p USING (prov, muni)
    LEFT JOIN capital_points c USING (prov)
    LEFT JOIN (SELECT DISTINCT folded FROM fallback_names JOIN names ON name = municipio)
        ON folded = s.muni
),
readings AS (
    SELECT lat, lon, start_date, end_date, tz, response_id, is_latest, position, day AS fecha,
           tmax, tmin, precip, viento
    FROM (SELECT lat, lon, start_date, end_date, tz, response_id, is_latest,
                 generate_subscripts(times, 1) AS position, unnest(times) AS text,
                 unnest(tmaxs) AS tmax, unnest(tmins) AS tmin,
                 unnest(precips) AS precip, unnest(vientos) AS viento,
                 least(coalesce(len(tmaxs), 0), coalesce(len(tmins), 0),
                       coalesce(len(precips), 0), coalesce(len(vientos), 0)) AS shortest
          FROM responses)
    LEFT JOIN dates USING (text)
    WHERE position <= shortest
),
answered AS (
    SELECT *, position = min(position) OVER (PARTITION BY response_id, fecha) AS is_first
    FROM readings
    WHERE is_latest AND tz = 'America/Argentina/Mendoza'
),
year_readings AS (
    SELECT * FROM answered WHERE start_date = '2024-01-01' AND end_date = '2024-12-31'
),
stored AS (
    SELECT provincia, municipio, d.day AS fecha,
           if(isnan(lat), NULL, lat) AS lat, if(isnan(lon), NULL, lon) AS lon,
           if(isnan(tmax), NULL, tmax) AS tmax, if(isnan(tmin), NULL, tmin) AS tmin,
           if(isnan(precip), NULL, precip) AS precip, if(isnan(viento), NULL, viento) AS viento,
           p.folded AS prov, m.folded AS muni, p.spanish AS prov_spanish, m.spanish AS muni_spanish,
           p.sql_key AS prov_sql, m.sql_key AS muni_sql
    FROM weather_stored w
    LEFT JOIN dates d ON d.text = w.fecha
    LEFT JOIN names p ON p.name = provincia
    LEFT JOIN names m ON m.name = municipio
),
weather AS (
    SELECT prov, muni, fecha,
           max(tmax) AS tmax, max(tmin) AS tmin, max(precip) AS precip, max(viento) AS viento,
           count(*) AS weather_rows
    FROM stored
    WHERE prov IS NOT NULL AND muni IS NOT NULL AND fecha IS NOT NULL
    GROUP BY ALL
),
holidays AS (
    SELECT day AS fecha, 1 AS flag, tipo AS tipo_feriado, nombre AS nombre_feriado
    FROM holiday_records h JOIN dates ON text = h.fecha
    WHERE anio = 2024 AND day IS NOT NULL
),
questions AS (
    SELECT lookup_id, requested_at, l.provincia, d.day AS fecha,
           coalesce(tz, 'America/Argentina/Mendoza') AS tz, g.id, g.nombre, g.lat, g.lon
    FROM weather_lookups l
    LEFT JOIN dates d ON d.text = l.fecha
    LEFT JOIN names p ON p.name = l.provincia
    LEFT JOIN names m ON m.name = l.municipio
    LEFT JOIN gazetteer g ON prov = p.folded AND muni = m.folded
    QUALIFY row_number() OVER (PARTITION BY lookup_id ORDER BY g.id, g.nombre, g.lat, g.lon) = 1
),
province_days AS (
    SELECT prov AS provincia, fecha, sum(cantidad)::BIGINT AS trips
    FROM rides
    WHERE prov IS NOT NULL AND fecha IS NOT NULL AND cantidad IS NOT NULL
    GROUP BY prov, fecha
),
place_days AS (
    SELECT prov AS provincia, muni AS municipio, fecha, month, trips, tmax, tmin, precip, viento,
           isodow(fecha)::INT AS weekday, fecha IN (SELECT fecha FROM holidays) AS is_holiday
    FROM (SELECT prov, muni, fecha, month, sum(cantidad)::BIGINT AS trips
          FROM rides
          WHERE prov IS NOT NULL AND muni IS NOT NULL AND fecha IS NOT NULL AND cantidad IS NOT NULL
          GROUP BY ALL)
    LEFT JOIN weather USING (prov, muni, fecha)
),
route_days AS (
    SELECT empresa, linea, fecha, month, sum(cantidad)::BIGINT AS trips
    FROM rides
    WHERE empresa IS NOT NULL AND linea IS NOT NULL AND fecha IS NOT NULL AND cantidad IS NOT NULL
    GROUP BY ALL
),
file_lines AS (
    SELECT file_id, line_no,
           CASE WHEN regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",]*))+') THEN
               list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^",]*)', 1),
                   lambda f: CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END)
           END AS fields
    FROM (SELECT file_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
          FROM (SELECT file_id, list_filter(
                           regexp_split_to_array(ltrim(csv_text, chr(65279)), '\r?\n'),
                           lambda line: line <> '') AS lines
                FROM ridership_files))
),
headers AS (SELECT file_id, fields AS header FROM file_lines WHERE line_no = 1),
sound_lines AS (
    SELECT file_id, header, list_transform(fields, lambda f:
               CASE WHEN f NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN') THEN f END) AS fields
    FROM file_lines JOIN headers USING (file_id)
    WHERE line_no > 1 AND len(fields) = len(header)
),
delivered AS (
    SELECT file_id,
           try_cast(regexp_extract(fields[list_position(header, 'DIA_TRANSPORTE')],
                                   (FROM date_pattern), 1) AS DATE) AS fecha,
           fields[list_position(header, 'NOMBRE_EMPRESA')] AS empresa,
           fields[list_position(header, 'LINEA')] AS linea,
           fields[list_position(header, 'TIPO_TRANSPORTE')] AS tipo_transporte,
           fields[list_position(header, 'PROVINCIA')] AS provincia,
           fields[list_position(header, 'MUNICIPIO')] AS municipio,
           try_cast(regexp_extract(fields[list_position(header, 'CANTIDAD')], '^-?\d+$') AS BIGINT)
               AS cantidad
    FROM sound_lines
)
