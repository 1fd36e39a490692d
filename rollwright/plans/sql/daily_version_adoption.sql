-- The hosts on each version at the end of each day.
-- uses: host_version_history
WITH days AS (
    SELECT CAST(unnest(generate_series(min(reported_at)::DATE, max(reported_at)::DATE, INTERVAL 1 DAY)) AS DATE) AS day
    FROM version_reports
)
SELECT day, project, version, count(*) AS n_hosts, count(*) / sum(count(*)) OVER (PARTITION BY day, project) AS share
FROM days JOIN host_version_history ON valid_from < day + 1 AND (valid_to IS NULL OR valid_to >= day + 1)
WHERE version IS NOT NULL
GROUP BY day, project, version
