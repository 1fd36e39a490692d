-- The release that each feed response names, or the reason to reject it.
WITH cut AS (
    SELECT DISTINCT
        response_id, project, fetched_at, raw IS NULL AS failed,
        regexp_extract_all(split_part(replace(raw, chr(13), ''), chr(10), 1), '[^ \t]+')[2] AS code,
        [piece FOR piece IN regexp_split_to_array(replace(raw, chr(13), ''), '[,\n]')
            IF contains(piece, 'tag_name')] AS pieces
    FROM responses
), judged AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(code, '[0-9]{1,9}') THEN TRY_CAST(code AS INTEGER) END AS status,
        CAST(coalesce(len(pieces), 0) AS INTEGER) AS n_tags,
        CASE WHEN n_tags = 1 THEN nullif(split_part(pieces[1], '"', 4), '') END AS tag,
        CASE
            WHEN failed THEN 'fetch_failed'
            WHEN status IS NULL OR status NOT BETWEEN 200 AND 299 THEN 'http_status'
            WHEN n_tags > 1 THEN 'ambiguous_tag'
            WHEN tag IS NULL THEN 'no_tag'
        END AS reject_reason
    FROM cut
)
SELECT
    response_id, project, fetched_at, status, n_tags, tag,
    CASE WHEN reject_reason IS NULL THEN regexp_replace(tag, '^v?', 'v') END AS release_version,
    reject_reason
FROM judged
