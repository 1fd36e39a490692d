-- Each update's version against what the feed had said by then.
-- uses: extract_releases, dispatch_invocations, run_outcomes
WITH informed AS (
    SELECT
        run_id, version AS installed_version,
        last(release_version ORDER BY fetched_at, response_id) AS feed_version,
        max(fetched_at) AS feed_fetched_at,
        bool_or(release_version = version) AS was_named
    FROM installer_runs r
    JOIN dispatch_invocations USING (run_id)
    JOIN run_outcomes USING (run_id)
    LEFT JOIN extract_releases e ON e.project = r.project AND reject_reason IS NULL AND fetched_at <= started_at
    WHERE action IN ('update', 'force') AND version IS NOT NULL
    GROUP BY run_id, version
)
SELECT
    * EXCLUDE (was_named),
    CASE
        WHEN feed_version IS NULL THEN 'no_feed'
        WHEN feed_version = installed_version THEN 'same'
        WHEN was_named THEN 'stale'
        ELSE 'unseen'
    END AS finding
FROM informed
