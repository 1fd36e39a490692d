-- The calls without root rights per project and user, by how they ended.
SELECT
    project, uid, count(*) AS n_calls, count(*) FILTER (declined) AS n_declined,
    count(*) FILTER (NOT declined AND exit_code IS DISTINCT FROM 0) AS n_failed,
    count(*) FILTER (NOT declined AND exit_code = 0) AS n_succeeded
FROM (
    SELECT DISTINCT *, run_id IN (SELECT run_id FROM run_lines WHERE line = 'declined, leaving') AS declined
    FROM installer_runs
    WHERE uid <> 0
)
GROUP BY project, uid
