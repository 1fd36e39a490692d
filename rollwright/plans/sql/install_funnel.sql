-- The runs that reach each stage of an update, per project and week.
WITH targeted AS (
    SELECT run_id, min(line_no) AS targeted_no FROM run_lines WHERE line LIKE 'info: target %' GROUP BY run_id
), fetching AS (
    SELECT run_id, min(line_no) AS fetching_no FROM run_lines JOIN targeted USING (run_id)
    WHERE line LIKE 'info: fetching %' AND line_no > targeted_no
    GROUP BY run_id
), unpacked AS (
    SELECT run_id, min(line_no) AS unpacked_no FROM run_lines JOIN fetching USING (run_id)
    WHERE line LIKE 'info: unpacked into %' AND line_no > fetching_no
    GROUP BY run_id
), installed AS (
    SELECT run_id, min(line_no) AS installed_no FROM run_lines JOIN unpacked USING (run_id)
    WHERE line LIKE 'info: now at %' AND line_no > unpacked_no
    GROUP BY run_id
)
SELECT
    project, CAST(date_trunc('week', started_at) AS DATE) AS week,
    count(*) AS n_targeted, count(fetching_no) AS n_fetching, count(unpacked_no) AS n_unpacked,
    count(installed_no) AS n_installed, count(installed_no) FILTER (exit_code = 0) AS n_succeeded
FROM (SELECT DISTINCT * FROM installer_runs)
JOIN targeted USING (run_id)
LEFT JOIN fetching USING (run_id)
LEFT JOIN unpacked USING (run_id)
LEFT JOIN installed USING (run_id)
GROUP BY 1, 2
