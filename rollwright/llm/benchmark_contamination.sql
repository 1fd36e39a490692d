-- What benchmark_contamination returns for unique ids, in DuckDB SQL with no regard for scale. No job runs it.
WITH split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (FROM documents UNION ALL BY NAME FROM benchmark)
), windows AS (
    SELECT item_id, unnest([words[i:i + 9] FOR i IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM split WHERE item_id IS NOT NULL AND len(words) > 0
), stretches AS (
    SELECT doc_id, unnest(range(1, len(words) - n + 2)) AS first,
        unnest([words[i:i + n - 1] FOR i IN range(1, len(words) - n + 2)]) AS phrase
    FROM split, (SELECT DISTINCT len(phrase) AS n FROM windows) WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(first, first + len(phrase))) AS place
    FROM stretches JOIN windows USING (phrase)
)
SELECT doc_id, len(words) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM split LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
GROUP BY doc_id, n_words
