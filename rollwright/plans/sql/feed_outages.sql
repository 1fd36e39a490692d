-- Series of two or more rejected responses. Each is grouped with the accepted response that ends it.
-- uses: extract_releases
WITH numbered AS (
    SELECT *, count(release_version) OVER (PARTITION BY project ORDER BY fetched_at DESC, response_id DESC) AS outage
    FROM extract_releases
), counted AS (
    SELECT *, count(reject_reason) OVER (PARTITION BY project, outage, reject_reason) AS n_alike FROM numbered
)
SELECT
    project,
    first(response_id ORDER BY fetched_at, response_id) AS first_response_id,
    min(fetched_at) AS started_at,
    max(fetched_at) FILTER (reject_reason IS NULL) AS recovered_at,
    count(reject_reason) AS n_responses,
    first(reject_reason ORDER BY n_alike DESC, reject_reason) AS main_reason
FROM counted
GROUP BY project, outage
HAVING n_responses >= 2
