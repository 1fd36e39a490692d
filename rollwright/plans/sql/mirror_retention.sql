-- The first reason, if any, to keep each archive.
-- uses: match_artifacts, verified_mirror_publish
WITH running AS (
    SELECT mirror.artifact_id
    FROM tagged_hosts
    JOIN match_artifacts USING (host_id)
    JOIN verified_mirror_publish mirror
        ON mirror.url = 'http://example.test/' || project || '/' || installed_version || '/' || artifact_name
), reasons AS (
    SELECT
        artifact_id, coalesce(octet_length(content), 0) AS size_bytes,
        CASE
            WHEN artifact_id IN (SELECT local_artifact_id FROM hosts WHERE local_install) THEN 'local'
            WHEN artifact_id IN (SELECT artifact_id FROM match_artifacts) THEN 'target'
            WHEN artifact_id IN (FROM running) THEN 'installed'
            WHEN fetched_at + INTERVAL 14 DAY >= max(fetched_at) OVER () THEN 'recent'
        END AS reason
    FROM artifacts
)
SELECT artifact_id, reason IS NOT NULL AS keep, reason, size_bytes FROM reasons
