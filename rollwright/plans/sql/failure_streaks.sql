-- Three or more failed runs in a row. Each streak is grouped with the successful run that ends it.
WITH numbered AS (
    SELECT
        *,
        count(*) FILTER (exit_code = 0) OVER (PARTITION BY host_id, project ORDER BY started_at DESC, run_id DESC)
            AS streak
    FROM (SELECT DISTINCT *, exit_code IS DISTINCT FROM 0 AS failed FROM installer_runs)
)
SELECT
    host_id, project, first(run_id ORDER BY started_at, run_id) AS first_run_id, count(*) FILTER (failed) AS n_runs,
    min(started_at) AS first_failed_at, max(started_at) FILTER (failed) AS last_failed_at,
    max(started_at) FILTER (NOT failed) AS recovered_at
FROM numbered
GROUP BY host_id, project, streak
HAVING n_runs >= 3
