-- Each host's service instances or its default unit, and whether it knows the project.
WITH found AS (
    SELECT
        host_id, project,
        list(DISTINCT regexp_extract(line, '[^ \t]+'))
            FILTER (listing = 'running' AND contains(line, project || '@')) AS instances,
        bool_or(listing = 'files' AND regexp_matches(line, '(^|\W)' || regexp_escape(project) || '($|\W)')) AS listed
    FROM hosts LEFT JOIN unit_lines USING (host_id)
    GROUP BY host_id, project
)
SELECT
    host_id, coalesce(list_sort(instances), [project || '.service']) AS units,
    coalesce(listed, false) AS known, instances IS NULL AS used_default
FROM found
