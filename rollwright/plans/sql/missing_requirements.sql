-- The commands that each action needs and a host lacks.
-- uses: pick_package_manager
WITH needs AS (
    SELECT
        host_id, unnest(['help', 'check', 'remove', 'local', 'up_to_date', 'install']) AS action,
        'tput' AS command, tput_package AS package
    FROM pick_package_manager
    UNION ALL SELECT host_id, unnest(['up_to_date', 'install']), 'curl', 'curl' FROM hosts
    UNION ALL SELECT host_id, unnest(['local', 'install']), 'unzip', 'unzip' FROM hosts
)
SELECT * FROM needs ANTI JOIN host_commands USING (host_id, command)
