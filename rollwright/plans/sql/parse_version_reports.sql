-- The version that each report names.
WITH answered AS (
    SELECT DISTINCT
        report_id, host_id, project, reported_at,
        CASE WHEN old_output <> '' THEN 'old' WHEN new_output <> '' THEN 'new' END AS flag,
        split_part(replace(coalesce(nullif(old_output, ''), new_output), chr(13), ''), chr(10), 1) AS first_line
    FROM version_reports
)
SELECT
    report_id, host_id, project, reported_at, flag,
    regexp_replace(regexp_extract_all(first_line, '[^ \t]+')[2], '^v?', 'v') AS version,
    CASE WHEN flag IS NULL THEN 'absent' WHEN version IS NULL THEN 'unreadable' ELSE 'installed' END AS state
FROM answered
