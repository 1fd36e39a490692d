-- The lines of the digest files.
SELECT
    artifact_id, CAST(line_no AS INTEGER) AS line_no, split_part(line, '= ', 1) AS algorithm,
    split_part(line, '= ', 2) AS digest, contains(line, '256=') AS is_256
FROM (
    SELECT artifact_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT artifact_id, string_split(digest_text, chr(10)) AS lines FROM digest_texts)
)
WHERE regexp_matches(line, '[^ \t\r]')
