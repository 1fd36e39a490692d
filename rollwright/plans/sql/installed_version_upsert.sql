-- What each host runs by its newest readable report.
-- uses: parse_version_reports
SELECT host_id, project, version, reported_at, report_id
FROM parse_version_reports
WHERE state <> 'unreadable'
QUALIFY row_number() OVER (PARTITION BY host_id, project ORDER BY reported_at DESC, report_id DESC) = 1
    AND state = 'installed'
