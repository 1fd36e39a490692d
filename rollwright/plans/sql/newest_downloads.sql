-- The newest download of each address.
SELECT DISTINCT ON (url) url, artifact_id FROM artifacts ORDER BY url, fetched_at DESC, artifact_id DESC
