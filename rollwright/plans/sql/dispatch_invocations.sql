-- The action that each command line asks for.
WITH RECURSIVE reading AS (
    SELECT DISTINCT run_id, coalesce(args, []) AS words, CAST(NULL AS VARCHAR) AS proxy FROM installer_runs
    UNION ALL
    SELECT run_id, words[3:], words[2] FROM reading WHERE words[1] IN ('-p', '--proxy') AND words[2] <> ''
), rest AS (
    SELECT DISTINCT ON (run_id)
        *,
        CASE
            WHEN len(words) = 0 OR words[1] IN ('-c', '--check', '-f', '--force', '-h', '--help') THEN NULL
            WHEN words[1] = '--remove' THEN if(len(words) > 1, 'extra_words', NULL)
            WHEN words[1] IN ('--version', '-l', '--local', '-p', '--proxy')
                THEN if(words[2] <> '', NULL, 'missing_value')
            ELSE 'unknown_option'
        END AS problem
    FROM reading
    ORDER BY run_id, len(words)
)
SELECT
    run_id,
    CASE
        WHEN problem IS NOT NULL THEN 'error'
        WHEN words[1] = '--remove' THEN 'remove'
        WHEN words[1] = '--version' THEN 'pinned'
        WHEN words[1] IN ('-c', '--check') THEN 'check'
        WHEN words[1] IN ('-f', '--force') THEN 'force'
        WHEN words[1] IN ('-h', '--help') THEN 'help'
        WHEN words[1] IN ('-l', '--local') THEN 'local'
        ELSE 'update'
    END AS action,
    CASE WHEN action IN ('pinned', 'local') THEN words[2] END AS value,
    proxy, problem
FROM rest
