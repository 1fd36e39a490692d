-- Each project's newest accepted response and its newest response of any kind.
-- uses: extract_releases
WITH polls AS (
    SELECT DISTINCT ON (project) * FROM extract_releases ORDER BY project, fetched_at DESC, response_id DESC
), answers AS (
    SELECT DISTINCT ON (project) * FROM extract_releases
    WHERE reject_reason IS NULL
    ORDER BY project, fetched_at DESC, response_id DESC
)
SELECT
    project, answers.release_version, answers.response_id, answers.fetched_at,
    polls.fetched_at AS last_polled_at, polls.reject_reason AS last_reject_reason
FROM polls LEFT JOIN answers USING (project)
