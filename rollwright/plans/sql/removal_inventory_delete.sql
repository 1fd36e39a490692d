-- The observed files that the removals leave.
-- uses: fleet_removal
WITH doomed AS (
    SELECT f.host_id, f.path
    FROM observed_files f JOIN managed_paths m USING (host_id) JOIN fleet_removal USING (host_id)
    WHERE CASE
        WHEN path_id = 2 THEN outcome = 'removed' AND f.path = m.path
        WHEN path_id IN (1, 3, 23, 24, 25, 26) THEN
            outcome IN ('removed', 'error:incomplete') AND (f.path = m.path OR starts_with(f.path, m.path || '/'))
    END
)
SELECT DISTINCT host_id, path, kind, size_bytes FROM observed_files ANTI JOIN doomed USING (host_id, path)
