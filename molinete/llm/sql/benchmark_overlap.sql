-- How much of each document quotes the benchmark, for DuckDB.
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
), split AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width
    FROM split WHERE kind = 'item' AND len(words) > 0
), windows AS (
    SELECT kind, id, start, width, array_to_string(words[start:start + width - 1], ' ') AS run
    FROM split, widths, unnest(range(1, len(words) - width + 2)) AS starts(start)
    WHERE kind = 'document' OR width = least(len(words), 10)
), quotations AS (
    SELECT doc.id, item.id::VARCHAR AS item_id, range(doc.start, doc.start + doc.width) AS places
    FROM windows doc JOIN windows item USING (run)
    WHERE doc.kind = 'document' AND item.kind = 'item'
), hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM quotations, unnest(places) AS covered(place)
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (id)
WHERE kind = 'document'
