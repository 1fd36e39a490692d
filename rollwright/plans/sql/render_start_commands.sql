-- The two drop-ins of each host and their start commands.
-- uses: host_paths, resolve_target, version_parts
SELECT
    host_id, unit,
    paths[CASE WHEN paths[9] IS NULL THEN 27 ELSE 29 END + CAST(unit = 'template' AS INTEGER)] AS path,
    CASE WHEN target_source IN ('local', 'none') THEN NULL WHEN as_target[1] > 4 THEN 'run' ELSE 'bare' END
        AS start_form,
    paths[1] || CASE start_form WHEN 'run' THEN ' run' WHEN 'bare' THEN '' END || CASE
        WHEN paths[9] IS NOT NULL THEN ' -confdir ' || paths[9]
        WHEN unit = 'main' THEN ' -config ' || paths[8]
        ELSE ' -config ' || paths[7] || '/%i.json'
    END AS exec_start
FROM (SELECT *, unnest(['main', 'template']) AS unit FROM host_paths)
JOIN resolve_target USING (host_id)
LEFT JOIN version_parts ON version = target_version
