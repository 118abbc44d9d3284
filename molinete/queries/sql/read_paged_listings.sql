WITH RECURSIVE served AS (
    SELECT page_id, listing_id, inicio, page.total AS total,
           coalesce(len(page.municipios), 0) AS received
    FROM pages
    QUALIFY page_id = max(page_id) OVER (PARTITION BY listing_id, inicio)
),
walk AS (
    SELECT listing_id, inicio, page_id, received, total
    FROM served
    WHERE inicio = 0 AND total IS NOT NULL
    UNION ALL
    SELECT w.listing_id, w.inicio + w.received, s.page_id, s.received, w.total
    FROM walk w
    LEFT JOIN served s ON s.listing_id = w.listing_id AND s.inicio = w.inicio + w.received
    WHERE w.received > 0 AND w.inicio + w.received < w.total
)
SELECT listing_id, inicio + record_no - 1 AS position, id AS municipio_id,
       provincia_nombre AS provincia, nombre AS municipio, lat, lon
FROM gazetteer
WHERE page_id IN (SELECT page_id FROM walk)
  AND listing_id NOT IN (SELECT listing_id FROM walk WHERE page_id IS NULL)
