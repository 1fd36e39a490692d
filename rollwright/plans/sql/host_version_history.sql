-- The periods in which each host ran each version.
-- uses: parse_version_reports
WITH kept AS (
    SELECT DISTINCT ON (host_id, project, reported_at) * FROM parse_version_reports
    WHERE state <> 'unreadable'
    ORDER BY host_id, project, reported_at, report_id DESC
), numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY host_id, project ORDER BY reported_at)
            - row_number() OVER (PARTITION BY host_id, project, version ORDER BY reported_at) AS n_others_before
    FROM kept
)
SELECT
    host_id, project, min(reported_at) AS valid_from,
    lead(min(reported_at)) OVER (PARTITION BY host_id, project ORDER BY min(reported_at)) AS valid_to,
    version, count(*) AS n_reports
FROM numbered
GROUP BY host_id, project, version, n_others_before
