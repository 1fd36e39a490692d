-- The main unit's start command against what the installed version needs.
-- uses: effective_start_commands, version_parts
WITH doubled AS (
    SELECT host_id FROM managed_paths SEMI JOIN observed_files USING (host_id, path)
    WHERE path_id IN (27, 29)
    GROUP BY host_id
    HAVING count(*) = 2
)
SELECT
    host_id,
    paths[1] || CASE WHEN as_installed[1] > 4 THEN ' run' ELSE '' END
        || coalesce(' -confdir ' || paths[9], ' -config ' || paths[8]) AS expected,
    CASE WHEN len(commands) = 1 THEN commands[1] END AS actual,
    CASE
        WHEN len(commands) = 0 THEN 'no_command'
        WHEN len(commands) > 1 THEN 'several_commands'
        WHEN actual = expected THEN 'ok'
        WHEN last_path NOT IN (paths[23], paths[27], paths[29]) THEN 'overridden'
        ELSE 'outdated'
    END AS finding,
    host_id IN (FROM doubled) AS both_dropins
FROM effective_start_commands
JOIN host_paths USING (host_id)
JOIN tagged_hosts USING (host_id)
JOIN version_parts ON version = installed_version
WHERE unit = 'main'
