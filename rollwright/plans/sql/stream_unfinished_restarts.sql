-- The stops that no later line answers within a minute.
SELECT DISTINCT run_id, line_no, host_id, logged_at AS stopped_at
FROM run_lines stop
WHERE line = 'info: service stopped' AND NOT EXISTS (
    FROM run_lines answer
    WHERE answer.run_id = stop.run_id AND answer.line_no > stop.line_no
        AND answer.line IN ('info: service started', 'info: uninstalled')
        AND answer.logged_at BETWEEN stop.logged_at AND stop.logged_at + INTERVAL 60 SECOND
)
