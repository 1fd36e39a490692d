-- Each host's runs in sessions with gaps of at most half an hour.
WITH gaps AS (
    SELECT
        *, started_at - INTERVAL 30 MINUTE > lag(started_at) OVER (PARTITION BY host_id ORDER BY started_at) AS opens
    FROM (SELECT DISTINCT * FROM installer_runs)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY host_id ORDER BY started_at) AS session_no FROM gaps
)
SELECT
    host_id, min(started_at) AS session_start, max(started_at) AS last_start, count(*) AS n_runs,
    count(*) FILTER (exit_code IS DISTINCT FROM 0) AS n_failed,
    last(exit_code IS NOT DISTINCT FROM 0 ORDER BY started_at, run_id) AS ended_well
FROM numbered
GROUP BY host_id, session_no
