WITH last_attempts AS (
    SELECT lat, lon, body AS text,
           CASE WHEN http_status IS NULL THEN 'no response'
                WHEN http_status <> 200 THEN 'HTTP ' || http_status
                WHEN body IS NULL OR NOT json_valid(body) THEN 'malformed JSON' END AS fault
    FROM weather_responses
    WHERE start_date = '2024-01-01' AND end_date = '2024-12-31' AND tz = 'America/Argentina/Mendoza'
    QUALIFY row_number() OVER (PARTITION BY lat, lon
                               ORDER BY fault IS NULL DESC, response_id DESC) = 1
)
SELECT lat, lon, text IS NULL OR fault IS NOT NULL AS failed,
       CASE WHEN NOT failed THEN text END AS body,
       CASE WHEN failed THEN coalesce(fault, 'not recorded') END AS error
FROM (SELECT DISTINCT lat, lon FROM spelled JOIN centroids USING (prov, muni))
LEFT JOIN last_attempts USING (lat, lon)
