-- Each download's result, counting only a digest fetched within ten minutes of it.
-- uses: verify_artifacts
SELECT
    a.artifact_id,
    CASE WHEN d.artifact_id IS NULL AND v.result <> 'no_download' THEN 'no_digest' ELSE v.result END AS result,
    d.fetched_at AS digest_fetched_at
FROM artifacts a
JOIN verify_artifacts v ON v.artifact_id = a.artifact_id
LEFT JOIN digest_texts d
    ON d.artifact_id = a.artifact_id AND abs(epoch_us(d.fetched_at) - epoch_us(a.fetched_at)) <= 600000000
WHERE url IS NOT NULL
