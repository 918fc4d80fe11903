WITH split_texts AS (
    SELECT is_item, id, row_number() OVER () AS row_no,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), word_runs AS (
    SELECT *, list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM (SELECT is_item, id, row_no, least(len(words), 10) AS width, unnest(words) AS word,
                 generate_subscripts(words, 1) AS place
          FROM split_texts)
), windows AS (
    SELECT id::VARCHAR AS item_id, width, run FROM word_runs WHERE is_item AND len(run) = width
), hits AS (
    SELECT row_no, item_id, unnest(range(place, place + w.width)) AS hit
    FROM (SELECT row_no, place, run[1:unnest((SELECT list(DISTINCT width) FROM windows))] AS run
          FROM word_runs WHERE NOT is_item)
    JOIN windows AS w USING (run)
)
SELECT id AS doc_id, len(words) AS n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM split_texts LEFT JOIN hits USING (row_no)
WHERE NOT is_item
GROUP BY row_no, id, len(words)
