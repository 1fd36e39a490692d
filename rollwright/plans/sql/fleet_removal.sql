-- The outcome of uninstalling on each host.
-- uses: host_gate, removal_audit
SELECT
    host_id,
    coalesce('error:' || coalesce(reason, gate, CASE WHEN NOT complete THEN 'incomplete' END), 'removed') AS outcome,
    CASE WHEN outcome IN ('removed', 'error:incomplete') AND pids <> '' THEN units ELSE [] END AS stop_units,
    CASE WHEN outcome = 'removed' THEN n_optional = 1 END AS helper_removed,
    CASE WHEN outcome = 'removed' THEN coalesce(paths[9], paths[7]) END AS config_folder,
    CASE WHEN outcome = 'removed' THEN remove_command || ' curl unzip' END AS cleanup_command
FROM hosts
JOIN host_gate USING (host_id)
JOIN pick_package_manager USING (host_id)
JOIN select_units USING (host_id)
JOIN removal_audit USING (host_id)
JOIN host_paths USING (host_id)
