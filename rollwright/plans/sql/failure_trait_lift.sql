-- The failure rate of runs with a trait or a pair of traits, relative to that of all runs on supported hosts.
-- uses: host_gate
WITH taken AS (
    SELECT DISTINCT
        run_id, exit_code IS DISTINCT FROM 0 AS failed,
        [
            'machine=' || a.machine, 'manager=' || manager, 'project=' || r.project,
            'proxied=' || if(proxy_host_id IS NULL, 'no', 'yes'), 'site=' || coalesce(nullif(site, ''), 'unknown')
        ] AS traits
    FROM installer_runs r
    JOIN hosts USING (host_id)
    JOIN host_gate USING (host_id)
    JOIN normalize_arch a USING (host_id)
    JOIN pick_package_manager USING (host_id)
    WHERE eligible
), selections AS (
    SELECT failed, trait_a, unnest(list_append(traits, '')) AS trait_b
    FROM (SELECT *, unnest(traits) AS trait_a FROM taken)
)
SELECT
    trait_a, trait_b, count(*) AS n_runs, count(*) FILTER (failed) AS n_failed,
    n_failed / n_runs / (SELECT nullif(count(*) FILTER (failed), 0) / count(*) FROM taken) AS lift
FROM selections
WHERE trait_b = '' OR trait_a < trait_b
GROUP BY trait_a, trait_b
HAVING n_runs >= 30
