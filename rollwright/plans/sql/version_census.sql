-- Hosts per project and installed version.
-- uses: tagged_hosts
SELECT
    project, coalesce(installed_version, 'none') AS version,
    count(*) AS n_hosts, count(pin) AS n_pinned, count(nullif(pids, '')) AS n_running,
    count(*) / sum(count(*)) OVER (PARTITION BY project) AS share,
    CAST(rank() OVER (PARTITION BY project ORDER BY count(*) DESC) AS INTEGER) AS popularity
FROM tagged_hosts
GROUP BY 1, 2
