-- The paths that a removal needs, may delete and leaves behind.
-- uses: managed_paths, select_units
SELECT
    host_id,
    CASE WHEN NOT known THEN 'not_installed' END AS gate,
    CAST(count(*) FILTER (path_id IN (1, 3, 23, 24, 25, 26)) AS INTEGER) AS n_required_present,
    n_required_present = 6 AS complete,
    CAST(count(*) FILTER (path_id = 2) AS INTEGER) AS n_optional,
    CAST(count(*) FILTER (path_id BETWEEN 7 AND 22) AS INTEGER) AS n_leftover
FROM select_units
LEFT JOIN (SELECT * FROM managed_paths SEMI JOIN observed_files USING (host_id, path)) USING (host_id)
GROUP BY host_id, known
