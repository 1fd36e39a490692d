-- The name by which each running service would be stopped, and whether that works.
-- uses: select_units
SELECT
    host_id, array_to_string(units, chr(10)) AS stop_argument,
    CASE
        WHEN used_default THEN 'ok'
        WHEN len(units) > 1 THEN 'several_units'
        WHEN NOT contains(units[1], '.') THEN 'not_a_unit'
        WHEN NOT starts_with(units[1], project || '@') THEN 'other_unit'
        ELSE 'ok'
    END AS finding,
    finding IN ('several_units', 'not_a_unit') AS aborts
FROM hosts JOIN select_units USING (host_id)
WHERE known AND pids <> ''
