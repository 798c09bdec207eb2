WITH texts AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT 'document' AS kind, doc_id AS id, text FROM documents
          UNION ALL SELECT 'item', item_id, text FROM benchmark)
), words AS (
    SELECT kind, id, len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), ahead AS (
    SELECT *, list(word) OVER (PARTITION BY kind, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS next
    FROM words
), windows AS (
    SELECT id AS item_id, next AS phrase, len(next) AS length
    FROM ahead WHERE kind = 'item' AND len(next) = least(size, 13)
), hits AS (
    SELECT id, item_id, unnest(range(place, place + length)) AS place
    FROM (SELECT id, place, next, unnest((SELECT list(DISTINCT length) FROM windows)) AS tried
          FROM ahead WHERE kind = 'document')
    JOIN windows ON next[:tried] = phrase
), totals AS (
    SELECT id, count(DISTINCT place) AS hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN totals USING (id) WHERE kind = 'document'
