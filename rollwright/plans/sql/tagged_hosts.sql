-- The hosts with their installed and pinned version, each with a leading v or null.
SELECT
    *,
    regexp_replace(nullif(current_version, ''), '^v?', 'v') AS installed_version,
    regexp_replace(nullif(pinned_version, ''), '^v?', 'v') AS pin
FROM hosts
