-- What the update check says on each host.
-- uses: host_gate, update_check
SELECT
    host_id, h.project,
    CASE
        WHEN NOT eligible THEN 'error:' || reason
        WHEN message IS NULL THEN 'pinned'
        WHEN message IN ('found', 'no_new_version') THEN message
        ELSE 'error:' || message
    END AS outcome,
    CAST(outcome LIKE 'error:%' AS INTEGER) AS exit_code,
    installed_version AS current_version,
    CASE WHEN outcome = 'found' THEN target_version END AS offered_version
FROM tagged_hosts h JOIN host_gate USING (host_id) JOIN update_check USING (host_id) JOIN resolve_target USING (host_id)
