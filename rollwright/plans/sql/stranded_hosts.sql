-- Hosts that count as up to date without running the feed's version.
-- uses: update_check
SELECT
    host_id, h.project, installed_version, target_version,
    CASE
        WHEN had.as_installed > wanted.as_target THEN 'ahead'
        WHEN contains(installed_version, '-') THEN 'prerelease'
        ELSE 'same_parts'
    END AS cause
FROM tagged_hosts h
JOIN resolve_target USING (host_id)
JOIN update_check USING (host_id)
JOIN version_parts had ON had.version = installed_version
JOIN version_parts wanted ON wanted.version = target_version
WHERE target_source = 'feed' AND verdict = 1 AND installed_version <> target_version
