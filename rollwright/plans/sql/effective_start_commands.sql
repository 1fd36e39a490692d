-- The start commands that are left after layering each unit file and its drop-ins.
-- uses: managed_paths
WITH units AS (
    SELECT host_id, CASE path_id WHEN 23 THEN 'main' ELSE 'template' END AS unit, path AS unit_path
    FROM managed_paths SEMI JOIN observed_files USING (host_id, path)
    WHERE path_id IN (23, 24)
), layers AS (
    SELECT DISTINCT
        host_id, unit, path,
        [line[11:] FOR line IN [trim(raw, ' ' || chr(9) || chr(13)) FOR raw IN string_split(content, chr(10))]
            IF starts_with(line, 'ExecStart=')] AS settings
    FROM units JOIN observed_files USING (host_id)
    WHERE path = unit_path
        OR (starts_with(path, unit_path) AND regexp_full_match(path[length(unit_path) + 1:], '\.d/[^/]*\.conf'))
), layered AS (
    SELECT
        host_id, unit, flatten(list(settings ORDER BY path)) AS all_settings,
        max(path) FILTER (len(settings) > 0) AS last_path, CAST(count(*) - 1 AS INTEGER) AS n_dropins
    FROM layers
    GROUP BY host_id, unit
)
SELECT
    host_id, unit,
    all_settings[coalesce(len(all_settings) - list_position(list_reverse(all_settings), '') + 2, 1):] AS commands,
    last_path, n_dropins
FROM layered
