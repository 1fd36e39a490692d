-- One row per host and managed path.
-- uses: host_paths
SELECT host_id, CAST(generate_subscripts(paths, 1) AS INTEGER) AS path_id, unnest(paths) AS path FROM host_paths
