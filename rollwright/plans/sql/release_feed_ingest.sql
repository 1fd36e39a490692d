-- One row per release that a feed has named.
-- uses: extract_releases
SELECT
    project, release_version, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
    count(*) AS n_responses, min(age) = 1 AS is_latest
FROM (
    SELECT *, row_number() OVER (PARTITION BY project ORDER BY fetched_at DESC, response_id DESC) AS age
    FROM extract_releases
    WHERE reject_reason IS NULL
)
GROUP BY project, release_version
