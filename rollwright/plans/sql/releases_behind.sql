-- The releases that each installed host has missed.
-- uses: release_feed_ingest, version_parts
WITH had AS (
    SELECT * FROM tagged_hosts JOIN version_parts ON version = installed_version
), offered AS (
    SELECT * FROM release_feed_ingest JOIN version_parts ON version = release_version
)
SELECT
    host_id, count(release_version) AS n_newer, min(first_seen) AS behind_since,
    CASE
        WHEN bool_or(offered.as_target[1] > had.as_installed[1]) THEN 'major'
        WHEN bool_or(offered.as_target[2] > had.as_installed[2]) THEN 'minor'
        WHEN count(release_version) > 0 THEN 'patch'
    END AS gap
FROM had
LEFT JOIN offered
    ON offered.project = had.project AND offered.version <> had.version AND offered.as_target > had.as_installed
GROUP BY host_id
