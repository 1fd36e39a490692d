-- Every path that was installed on a host, its removal if any, and whether the file scan agrees.
WITH events AS (
    SELECT DISTINCT
        host_id, logged_at, run_id, line_no, line LIKE 'installed: /%' AS is_install,
        rtrim(line[strpos(line, '/'):], '/') AS path
    FROM run_lines
    WHERE line LIKE 'installed: /%' OR line LIKE 'removed: /%'
), installs AS (
    SELECT *, count(*) OVER (PARTITION BY host_id, path) AS n_installs
    FROM events
    WHERE is_install
    QUALIFY row_number() OVER (PARTITION BY host_id, path ORDER BY logged_at DESC, run_id DESC, line_no DESC) = 1
), ledger AS (
    SELECT i.host_id, i.path, i.n_installs, i.run_id, i.logged_at AS installed_at, min(r.logged_at) AS removed_at
    FROM installs i LEFT JOIN (FROM events WHERE NOT is_install) r
        ON r.host_id = i.host_id AND starts_with(i.path || '/', r.path || '/')
            AND (r.logged_at, r.run_id, r.line_no) > (i.logged_at, i.run_id, i.line_no)
    GROUP BY ALL
)
SELECT
    ledger.*,
    CASE
        WHEN host_id NOT IN (SELECT host_id FROM observed_files) THEN 'unscanned'
        WHEN removed_at IS NULL THEN if(seen, 'present', 'vanished')
        ELSE if(seen, 'reappeared', 'removed')
    END AS finding
FROM ledger LEFT JOIN (SELECT DISTINCT host_id, path, true AS seen FROM observed_files) USING (host_id, path)
