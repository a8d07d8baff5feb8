-- Every window of every benchmark item, sought at every place of every document.
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, text FROM benchmark
),
worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
),
windows AS (
    SELECT item_id, least(len(words), 13) AS size, unnest([
        array_to_string(words[start:start + 12], ' ')
        FOR start IN range(1, greatest(len(words) - 12, 1) + 1)
    ]) AS passage
    FROM worded
    WHERE doc_id IS NULL AND len(words) > 0
),
stretches AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS start, unnest([
        array_to_string(words[place:place + size - 1], ' ')
        FOR place IN range(1, len(words) - size + 2)
    ]) AS passage
    FROM (
        SELECT doc_id, words, unnest((SELECT list(DISTINCT size) FROM windows)) AS size
        FROM worded
        WHERE doc_id IS NOT NULL
    )
),
hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + size)) AS place
    FROM stretches JOIN windows USING (passage)
),
totals AS (
    SELECT
        doc_id,
        count(DISTINCT place) AS hit,
        count(DISTINCT item_id) AS items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hits
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(hit, 0) AS n_hit,
    coalesce(items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM worded LEFT JOIN totals USING (doc_id)
WHERE doc_id IS NOT NULL
