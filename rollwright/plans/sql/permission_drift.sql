-- The modes, owners and groups of managed files that differ from what an install sets.
-- uses: managed_paths
WITH found AS (
    SELECT * FROM managed_paths JOIN observed_files USING (host_id, path) WHERE kind <> 'link'
), with_nogroup AS (
    SELECT host_id FROM fact_lines WHERE source = 'id' AND regexp_matches(line, '\bnogroup\b')
), checks AS (
    SELECT
        host_id, path_id, 'mode' AS attribute, path,
        CASE
            WHEN path_id IN (1, 2) THEN '755'
            WHEN path_id IN (4, 5, 23, 24) THEN '644'
            WHEN path_id = 20 THEN '700'
            WHEN path_id IN (21, 22) THEN '600'
        END AS expected,
        mode AS actual
    FROM found
    UNION SELECT host_id, path_id, 'owner', path, 'nobody', owner_name FROM found WHERE path_id BETWEEN 20 AND 22
    UNION SELECT host_id, path_id, 'group', path, if(host_id IN (FROM with_nogroup), 'nogroup', 'nobody'), group_name
    FROM found
    WHERE path_id BETWEEN 20 AND 22
)
SELECT * FROM checks WHERE expected <> actual
