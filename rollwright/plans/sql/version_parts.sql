-- The three parts of every version that occurs anywhere, read as a target and as an installed version.
-- uses: tagged_hosts, extract_releases, parse_version_reports
WITH versions AS (
    SELECT unnest([installed_version, pin]) AS version FROM tagged_hosts
    UNION SELECT release_version FROM extract_releases
    UNION SELECT version FROM parse_version_reports
), fields AS (
    SELECT version, string_split(version[2:], '.') AS whole, string_split(split_part(version[2:], '-', 1), '.') AS bare
    FROM versions
    WHERE version IS NOT NULL
)
SELECT
    version,
    [coalesce(TRY_CAST(regexp_extract(part, '^[0-9]+') AS BIGINT), 0) FOR part IN [whole[1], whole[2], whole[-1]]]
        AS as_target,
    [coalesce(TRY_CAST(regexp_extract(part, '^[0-9]+') AS BIGINT), 0) FOR part IN [bare[1], bare[2], bare[-1]]]
        AS as_installed
FROM fields
