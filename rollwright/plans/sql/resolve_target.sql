-- The version that each host should have, and where it comes from.
-- uses: tagged_hosts, release_feed_ingest
SELECT
    host_id, project,
    CASE WHEN pin IS NOT NULL THEN pin WHEN is_local THEN installed_version ELSE release_version END AS target_version,
    CASE
        WHEN pin IS NOT NULL THEN 'pinned'
        WHEN is_local THEN 'local'
        WHEN release_version IS NOT NULL THEN 'feed'
        ELSE 'none'
    END AS target_source
FROM (SELECT *, local_install AND installed_version IS NOT NULL AS is_local FROM tagged_hosts)
LEFT JOIN (SELECT * FROM release_feed_ingest WHERE is_latest) USING (project)
