-- The newest good download of each address.
-- uses: verify_artifacts
WITH downloads AS (
    SELECT * FROM artifacts JOIN verify_artifacts USING (artifact_id) WHERE url IS NOT NULL
), published AS (
    SELECT DISTINCT ON (url) * FROM downloads WHERE result = 'ok' ORDER BY url, fetched_at DESC, artifact_id DESC
)
SELECT
    url, CASE WHEN artifact_id IS NULL THEN 'withheld' ELSE 'published' END AS status,
    artifact_id, actual AS sha256, octet_length(content) AS size_bytes, n_rejected
FROM (SELECT url, count(*) FILTER (result <> 'ok') AS n_rejected FROM downloads GROUP BY url)
LEFT JOIN published USING (url)
