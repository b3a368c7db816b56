WITH split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION
        SELECT true, item_id, text FROM benchmark
    )
), words AS (
    SELECT id AS doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split WHERE NOT is_item
), ahead AS (
    SELECT doc_id, place, word, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS next_words
    FROM words
), windows AS (
    SELECT id::VARCHAR AS item_id, words[place:place + 9] AS wanted
    FROM split, generate_series(1, greatest(len(words) - 9, 1)) AS places(place)
    WHERE is_item AND len(words) > 0
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + len(wanted))) AS place
    FROM ahead JOIN windows ON word = wanted[1] AND next_words[:len(wanted)] = wanted
), totals AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM hits GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    totals.doc_id IS NOT NULL AS contaminated
FROM split LEFT JOIN totals ON totals.doc_id = id
WHERE NOT is_item
