-- Timely responses per project in windows of a day that start every six hours.
-- uses: extract_releases
SELECT
    project,
    time_bucket(INTERVAL 6 HOUR, fetched_at) - back * INTERVAL 6 HOUR AS window_start,
    count(*) AS n_responses,
    count(*) FILTER (reject_reason IS NULL) AS n_accepted,
    count(*) FILTER (reject_reason = 'fetch_failed') AS n_fetch_failed,
    count(*) FILTER (reject_reason = 'http_status') AS n_http_status,
    count(*) FILTER (reject_reason IN ('no_tag', 'ambiguous_tag')) AS n_bad_tag
FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM extract_releases)
WHERE response_id IN (SELECT response_id FROM responses WHERE received_at <= fetched_at + INTERVAL 24 HOUR)
GROUP BY 1, 2
