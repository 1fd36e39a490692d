-- One record per run, from its console lines.
WITH printed AS (
    SELECT
        run_id, count(*) AS n, count(*) FILTER (line LIKE 'installed: %') AS n_files,
        first(line[8:] ORDER BY line_no) FILTER (line LIKE 'error: %') AS first_error,
        last(line[14:] ORDER BY line_no) FILTER (line LIKE 'info: now at %') AS version,
        bool_or(line = 'info: uninstalled') AS removed
    FROM (SELECT DISTINCT * FROM run_lines)
    GROUP BY run_id
)
SELECT DISTINCT
    run_id, host_id, project,
    CASE
        WHEN exit_code IS NULL THEN 'killed'
        WHEN exit_code <> 0 THEN 'failed'
        WHEN version IS NOT NULL THEN 'installed'
        WHEN removed THEN 'removed'
        ELSE 'no_change'
    END AS outcome,
    first_error, version, coalesce(n, 0) AS n_lines, coalesce(n_files, 0) AS n_installed
FROM installer_runs LEFT JOIN printed USING (run_id)
