WITH texts AS (SELECT 'document' AS side, doc_id AS id, text FROM documents UNION ALL SELECT 'item', item_id, text FROM benchmark),
split AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
),
phrases AS (
    SELECT id AS item_id, unnest([words[start:start + 12] FOR start IN range(1, greatest(len(words) - 11, 2))]) AS phrase
    FROM split WHERE side = 'item' AND len(words) > 0
),
placed AS (SELECT id AS doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split WHERE side = 'document'),
runs AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 12 FOLLOWING) AS run
    FROM placed
),
starts AS (SELECT doc_id, place, run[1:size] AS phrase FROM runs, (SELECT DISTINCT len(phrase) AS size FROM phrases)),
hits AS (SELECT doc_id, item_id, unnest(range(place, place + len(phrase))) AS hit FROM starts JOIN phrases USING (phrase))
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT id AS doc_id, len(words) AS n_words FROM split WHERE side = 'document') LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
