-- Whether each host is supported, and the first reason if not.
-- uses: normalize_arch, pick_package_manager
WITH with_systemd AS (
    (
        (
            SELECT host_id FROM hosts WHERE dockerenv
            UNION SELECT host_id FROM fact_lines WHERE source = 'cgroup' AND regexp_matches(line, 'docker|lxc')
        )
        INTERSECT SELECT host_id FROM host_commands WHERE command = 'systemctl'
    )
    UNION SELECT host_id FROM hosts WHERE run_systemd_dir
    UNION SELECT host_id FROM fact_lines WHERE source = 'init' AND contains(line, 'systemd')
), reasons AS (
    SELECT
        host_id,
        CASE
            WHEN kernel IS DISTINCT FROM 'Linux' THEN 'unsupported_os'
            WHEN normalize_arch.machine IS NULL THEN 'unsupported_arch'
            WHEN NOT coalesce(has_os_release, false) THEN 'outdated_distribution'
            WHEN host_id NOT IN (FROM with_systemd) THEN 'no_systemd'
            WHEN manager IS NULL THEN 'no_package_manager'
        END AS reason
    FROM hosts JOIN normalize_arch USING (host_id) JOIN pick_package_manager USING (host_id)
)
SELECT host_id, reason IS NULL AS eligible, reason FROM reasons
