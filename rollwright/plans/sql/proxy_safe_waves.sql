-- The hosts that depend on each host, and the wave in which it can restart.
-- uses: proxy_walks
WITH reached AS (
    SELECT visited[-1] AS host_id, count(*) - 1 AS n_dependents, max(len(visited)) AS longest
    FROM proxy_walks
    GROUP BY 1
)
SELECT
    host_id, n_dependents, origin IS NOT NULL AS on_ring,
    CASE WHEN origin IS NULL THEN CAST(longest AS INTEGER) END AS wave
FROM reached LEFT JOIN proxy_walks ON origin = host_id AND ahead = host_id
