-- How long updates keep the service down, per project and day.
WITH stops AS (
    SELECT DISTINCT ON (run_id) run_id, line_no AS stop_no, logged_at AS stopped_at FROM run_lines
    WHERE line = 'info: service stopped'
        AND run_id NOT IN (SELECT run_id FROM run_lines WHERE line = 'info: uninstalled')
    ORDER BY run_id, line_no
), starts AS (
    SELECT DISTINCT ON (run_id) run_id, CAST(trunc((epoch_us(logged_at) - epoch_us(stopped_at)) / 1000) AS BIGINT) AS ms
    FROM run_lines JOIN stops USING (run_id)
    WHERE line = 'info: service started' AND line_no > stop_no
    ORDER BY run_id, line_no
)
SELECT
    project, CAST(stopped_at AS DATE) AS day, count(*) AS n_stops, count(*) - count(ms) AS n_not_restarted,
    CAST(sum(ms) AS BIGINT) AS total_ms, quantile_disc(ms, 0.5) AS median_ms, max(ms) AS max_ms
FROM (SELECT DISTINCT run_id, project FROM installer_runs) JOIN stops USING (run_id) LEFT JOIN starts USING (run_id)
GROUP BY 1, 2
