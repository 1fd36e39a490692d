-- What repeated_lines returns for documents with unique ids, in DuckDB SQL with no regard for scale. No job runs it.
WITH lines AS (
    SELECT doc_id, unnest(string_split(text, chr(10))) AS line,
        generate_subscripts(string_split(text, chr(10)), 1) AS no
    FROM documents WHERE text != ''
), windows AS (
    SELECT doc_id, no AS first_no, max(no) OVER three AS last_no, list(trim(line, E' \t\r')) OVER three AS contents
    FROM lines WHERE trim(line, E' \t\r') != ''
    WINDOW three AS (PARTITION BY doc_id ORDER BY no ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), later AS (
    FROM windows WHERE len(contents) = 3 QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, first_no) > 1
), judged AS (
    SELECT *, EXISTS (FROM later WHERE later.doc_id = lines.doc_id AND no BETWEEN first_no AND last_no) AS removed
    FROM lines
)
SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY no) FILTER (NOT removed), left(text, 0)) AS text,
    count(no) AS n_lines, count(no) FILTER (removed) AS n_removed
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id, documents.text
