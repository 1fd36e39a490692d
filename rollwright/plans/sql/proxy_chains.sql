-- Where each host's chain of proxies ends.
-- uses: proxy_walks
SELECT DISTINCT ON (origin)
    origin AS host_id,
    CASE
        WHEN ahead IS NULL THEN if(len(visited) = 1, 'direct', 'chained')
        ELSE if(list_contains(visited, ahead), 'loop', 'broken')
    END AS status,
    CASE WHEN ahead IS NULL THEN visited[-1] END AS exit_host_id,
    CASE WHEN ahead IS NULL THEN CAST(len(visited) - 1 AS INTEGER) END AS hops,
    CASE WHEN status = 'chained' THEN running END AS all_running
FROM proxy_walks
ORDER BY origin, len(visited) DESC
