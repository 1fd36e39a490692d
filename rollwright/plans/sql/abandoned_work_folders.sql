-- The folders that a run unpacked into and did not remove, or finish with, on a later line.
SELECT DISTINCT ON (run_id, line) run_id, line[21:] AS folder, host_id, logged_at AS unpacked_at
FROM run_lines unpacking
WHERE line LIKE 'info: unpacked into %' AND NOT EXISTS (
    FROM run_lines cleanup
    WHERE cleanup.run_id = unpacking.run_id AND cleanup.line_no > unpacking.line_no
        AND (cleanup.line = 'removed: ' || unpacking.line[21:] OR cleanup.line LIKE 'info: now at %')
)
ORDER BY run_id, line, line_no DESC
