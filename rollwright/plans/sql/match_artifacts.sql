-- Each host's archive and the stored download for it.
-- uses: normalize_arch, resolve_target, newest_downloads
WITH named AS (
    SELECT
        host_id, project || '-linux-' || machine || '.zip' AS artifact_name,
        'http://example.test/' || project || '/' || target_version || '/' || artifact_name AS url
    FROM resolve_target JOIN normalize_arch USING (host_id)
)
SELECT host_id, artifact_name, url, url || '.dgst' AS digest_url, artifact_id IS NOT NULL AS available, artifact_id
FROM named LEFT JOIN newest_downloads USING (url)
