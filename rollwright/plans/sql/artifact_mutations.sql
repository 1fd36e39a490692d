-- Good downloads that differ from the good download before them.
-- uses: verify_artifacts
SELECT
    artifact_id, url, fetched_at AS changed_at, lag(artifact_id) OVER in_order AS previous_artifact_id,
    actual AS sha256, lag(actual) OVER in_order AS previous_sha256
FROM artifacts JOIN verify_artifacts USING (artifact_id)
WHERE url IS NOT NULL AND result = 'ok'
WINDOW in_order AS (PARTITION BY url ORDER BY fetched_at, artifact_id)
QUALIFY actual <> previous_sha256
