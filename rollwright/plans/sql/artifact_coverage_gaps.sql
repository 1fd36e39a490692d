-- Releases whose newest download is missing or bad for a build that supported hosts need.
-- uses: host_gate, release_feed_ingest, verified_mirror_publish, newest_downloads
WITH wanted AS (
    SELECT
        project, release_version, a.machine, is_latest, count(*) AS n_hosts,
        concat('http://example.test/', project, '/', release_version, '/', project, '-linux-', a.machine, '.zip') AS url
    FROM hosts
    JOIN host_gate USING (host_id)
    JOIN normalize_arch a USING (host_id)
    JOIN release_feed_ingest USING (project)
    WHERE eligible
    GROUP BY ALL
)
SELECT
    project, release_version, machine, coalesce(result, 'never_fetched') AS problem,
    coalesce(status = 'published', false) AS older_copy_ok, is_latest, n_hosts
FROM wanted
LEFT JOIN newest_downloads USING (url)
LEFT JOIN verify_artifacts USING (artifact_id)
LEFT JOIN verified_mirror_publish USING (url)
WHERE result IS DISTINCT FROM 'ok'
