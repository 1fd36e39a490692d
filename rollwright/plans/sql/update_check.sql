-- How each host's version compares with its target.
-- uses: resolve_target, version_parts
WITH verdicts AS (
    SELECT
        h.host_id, h.project, installed_version IS NOT NULL AS installed,
        CASE
            WHEN target_version IS NULL THEN NULL
            WHEN target_source = 'pinned' THEN 2
            WHEN target_version = installed_version THEN 1
            WHEN wanted.as_target > coalesce(had.as_installed, [0, 0, 0]) THEN 0
            ELSE 1
        END AS verdict
    FROM tagged_hosts h
    JOIN resolve_target USING (host_id)
    LEFT JOIN version_parts wanted ON wanted.version = target_version
    LEFT JOIN version_parts had ON had.version = installed_version
)
SELECT DISTINCT
    v.host_id, installed, verdict,
    CASE
        WHEN f.path IS NULL THEN 'not_installed'
        WHEN verdict IS NULL THEN 'no_target'
        WHEN verdict = 0 THEN 'found'
        WHEN verdict = 1 THEN 'no_new_version'
    END AS message
FROM verdicts v
LEFT JOIN observed_files f ON f.host_id = v.host_id AND f.path = '/etc/systemd/system/' || project || '.service'
