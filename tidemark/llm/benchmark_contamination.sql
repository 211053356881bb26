WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL
    SELECT true, item_id, text FROM benchmark
),
split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
),
widths AS (SELECT DISTINCT least(len(words), 10) AS width FROM split WHERE is_item AND len(words) > 0),
windows AS (
    SELECT is_item, id, width, unnest(range(len(words) - width + 1)) AS start, unnest([
        array_to_string(words[place + 1 : place + width], ' ')
        FOR place IN range(len(words) - width + 1)
    ]) AS spelled
    FROM split JOIN widths ON NOT is_item OR width = least(len(words), 10)
),
hits AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.start, d.start + d.width)) AS place
    FROM windows d JOIN windows i USING (spelled)
    WHERE i.is_item AND NOT d.is_item
)
SELECT
    id AS doc_id,
    any_value(len(words)) AS n_words,
    count(DISTINCT place) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(place) > 0 AS contaminated
FROM split LEFT JOIN hits USING (id)
WHERE NOT is_item
GROUP BY id
