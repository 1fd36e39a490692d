-- Each fetch against the retry rule.
WITH attempts AS (
    SELECT DISTINCT *, epoch_us(started_at) AS start_us FROM transfers
)
SELECT
    a.run_id, a.url, count(*) AS n_attempts,
    arg_max(coalesce(a.http_status BETWEEN 200 AND 299, false), a.attempt_no) AS succeeded,
    max(a.attempt_no) > 6 AS too_many,
    coalesce(bool_or(a.start_us < earlier.start_us + earlier.duration_ms * 1000 + 10000000), false) AS too_soon,
    max(a.start_us) - min(a.start_us) > 60000000 AS too_late
FROM attempts a
LEFT JOIN attempts earlier
    ON earlier.run_id = a.run_id AND earlier.url = a.url AND earlier.attempt_no = a.attempt_no - 1
GROUP BY a.run_id, a.url
