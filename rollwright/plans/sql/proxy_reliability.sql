-- Each proxy's daily failure rate against its previous week.
WITH daily AS (
    SELECT
        coalesce(nullif(proxy, ''), 'direct') AS proxy, CAST(started_at AS DATE) AS day, count(*) AS n_attempts,
        count(*) FILTER (http_status IS NULL OR http_status IN (408, 429) OR http_status >= 500) AS n_failed
    FROM (SELECT DISTINCT * FROM transfers)
    GROUP BY 1, 2
)
SELECT
    today.*,
    today.n_failed / today.n_attempts AS failure_rate,
    sum(earlier.n_failed) / sum(earlier.n_attempts) AS prior_rate,
    coalesce(
        today.n_failed >= 5 AND today.n_failed * sum(earlier.n_attempts) > 2 * sum(earlier.n_failed) * today.n_attempts,
        false
    ) AS spike
FROM daily today LEFT JOIN daily earlier ON earlier.proxy = today.proxy AND today.day - earlier.day BETWEEN 1 AND 7
GROUP BY today.proxy, today.day, today.n_attempts, today.n_failed
