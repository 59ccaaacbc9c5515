-- Every window of every item, looked up at every word of every document.
WITH texts AS (
    SELECT
        is_item, id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark
    )
),
item_windows AS (
    SELECT
        id AS item_id, least(len(words), 10) AS size,
        unnest([array_to_string(words[n:n + 9], ' ') FOR n IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM texts
    WHERE is_item AND len(words) > 0
),
onward AS (
    SELECT
        id AS doc_id, place,
        list(word) OVER (PARTITION BY id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 9 FOLLOWING) AS words
    FROM (SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts WHERE NOT is_item)
),
document_windows AS (
    SELECT doc_id, place, size, array_to_string(words[:size], ' ') AS phrase
    FROM onward JOIN (SELECT DISTINCT size FROM item_windows) ON size <= len(words)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (
        SELECT doc_id, item_id, unnest(range(place, place + size)) AS word
        FROM document_windows JOIN item_windows USING (size, phrase)
    )
    GROUP BY doc_id
)
SELECT
    id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.doc_id IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits ON id = hits.doc_id
WHERE NOT is_item
