-- How quickly hosts moved to each release, and how many went back.
-- uses: host_version_history, release_feed_ingest, version_parts
WITH moves AS (
    SELECT *, lead(as_installed) OVER in_order < as_installed AS went_back
    FROM host_version_history LEFT JOIN version_parts USING (version)
    WINDOW in_order AS (PARTITION BY host_id, project ORDER BY valid_from)
    QUALIFY lag(version) OVER in_order IS NOT NULL
), adoptions AS (
    SELECT DISTINCT ON (host_id, project, version) *, version AS release_version
    FROM moves
    ORDER BY host_id, project, version, valid_from
)
SELECT
    project, release_version, count(host_id) AS n_adopters,
    quantile_disc(CAST(trunc((epoch_us(valid_from) - epoch_us(first_seen)) / 1000000) AS BIGINT), 0.5) AS median_lag_s,
    count(*) FILTER (went_back) AS n_rollbacks,
    n_rollbacks / nullif(n_adopters, 0) AS rollback_rate
FROM release_feed_ingest LEFT JOIN adoptions USING (project, release_version)
GROUP BY project, release_version
