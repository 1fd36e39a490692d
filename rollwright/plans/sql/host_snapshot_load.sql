-- The rows and hosts of each fact table per verdict.
WITH copies AS (
    SELECT 'fact_lines' AS table_name, host_id, line AS value, row_number() OVER (PARTITION BY t) AS n FROM fact_lines t
    UNION ALL SELECT 'host_commands', host_id, command, row_number() OVER (PARTITION BY t) FROM host_commands t
    UNION ALL SELECT 'unit_lines', host_id, line, row_number() OVER (PARTITION BY t) FROM unit_lines t
    UNION ALL SELECT 'observed_files', host_id, path, row_number() OVER (PARTITION BY t) FROM observed_files t
), judged AS (
    SELECT
        table_name, host_id,
        CASE
            WHEN n > 1 THEN 'repeat'
            WHEN host_id NOT IN (SELECT host_id FROM hosts) THEN 'unknown_host'
            WHEN coalesce(value, '') = '' THEN 'no_value'
            ELSE 'loaded'
        END AS verdict
    FROM copies
), grid AS (
    SELECT table_name, unnest(['repeat', 'unknown_host', 'no_value', 'loaded']) AS verdict
    FROM (SELECT unnest(['fact_lines', 'host_commands', 'unit_lines', 'observed_files']) AS table_name)
)
SELECT table_name, verdict, count(host_id) AS n_rows, count(DISTINCT host_id) AS n_hosts
FROM grid LEFT JOIN judged USING (table_name, verdict)
GROUP BY table_name, verdict
