-- Each archive's hash against its digest file.
-- uses: digest_catalog
WITH demanded AS (
    SELECT artifact_id, string_agg(digest, chr(10) ORDER BY line_no) AS digests
    FROM digest_catalog
    WHERE is_256
    GROUP BY artifact_id
)
SELECT
    artifact_id,
    CASE WHEN digest_text IS NOT NULL THEN coalesce(digests, '') END AS expected,
    sha256(content) AS actual,
    CASE
        WHEN content IS NULL THEN 'no_download'
        WHEN digest_text IS NULL THEN 'no_digest'
        WHEN rtrim(digest_text, chr(10)) = 'Not Found' THEN 'unsupported'
        WHEN expected <> actual THEN 'mismatch'
        ELSE 'ok'
    END AS result
FROM artifacts LEFT JOIN digest_texts USING (artifact_id) LEFT JOIN demanded USING (artifact_id)
