-- The hosts whose newest report is behind the feed.
-- uses: installed_version_upsert, resolve_target, version_parts
SELECT host_id, had.version AS reported_version, reported_at, target_version
FROM installed_version_upsert
JOIN resolve_target USING (host_id, project)
JOIN version_parts had USING (version)
JOIN version_parts wanted ON wanted.version = target_version
WHERE target_source = 'feed' AND had.version <> target_version AND wanted.as_target > had.as_installed
