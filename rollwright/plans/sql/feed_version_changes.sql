-- The changes of what each feed calls latest.
-- uses: version_parts
WITH steps AS (
    SELECT
        *,
        lag(release_version) OVER in_order AS previous_version,
        lag(as_target) OVER in_order AS previous_parts,
        row_number() OVER (PARTITION BY project, release_version ORDER BY fetched_at, response_id) > 1 AS seen_before
    FROM extract_releases JOIN version_parts ON version = release_version
    WINDOW in_order AS (PARTITION BY project ORDER BY fetched_at, response_id)
)
SELECT
    response_id, project, fetched_at, previous_version, release_version,
    CASE
        WHEN as_target > previous_parts THEN 'forward'
        WHEN as_target < previous_parts THEN 'backward'
        ELSE 'sideways'
    END AS direction,
    seen_before
FROM steps
WHERE previous_version <> release_version
