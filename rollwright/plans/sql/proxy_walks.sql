-- Every stretch of every host's walk along its proxies, up to the first host that it would visit twice.
WITH RECURSIVE walks AS (
    SELECT host_id AS origin, [host_id] AS visited, proxy_host_id AS ahead, true AS running FROM hosts
    UNION ALL
    SELECT origin, list_append(visited, host_id), proxy_host_id, running AND coalesce(pids <> '', false)
    FROM walks JOIN hosts ON host_id = ahead
    WHERE NOT list_contains(visited, host_id)
)
SELECT * FROM walks
