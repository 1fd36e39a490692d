-- The configs and logs on hosts without the program.
-- uses: host_paths
WITH files AS (
    SELECT DISTINCT * FROM observed_files JOIN host_paths USING (host_id)
)
SELECT
    host_id,
    count(*) FILTER (kind = 'file') AS n_files,
    CAST(coalesce(sum(size_bytes) FILTER (kind = 'file'), 0) AS BIGINT) AS total_bytes,
    CAST(coalesce(sum(size_bytes) FILTER (kind = 'file' AND starts_with(path, paths[20] || '/')), 0) AS BIGINT)
        AS log_bytes,
    max(modified_at) AS last_modified
FROM files
WHERE len([top FOR top IN [paths[7], paths[9], paths[20]] IF path = top OR starts_with(path, top || '/')]) > 0
    AND host_id NOT IN (SELECT host_id FROM files WHERE path = paths[1])
GROUP BY host_id
