-- Cleaned header names: one leading byte-order mark removed, surrounding white space trimmed,
-- empty names dropped, the last of repeated names kept; position among the raw names.
WITH f AS (
    SELECT snap_id, file_name, string_split(header, '|') AS names FROM feed_files
    WHERE http_status = 200 AND header IS NOT NULL AND header <> ''
), n AS (
    SELECT snap_id, file_name, unnest(names) AS raw_name, generate_subscripts(names, 1) AS position FROM f
), c AS (
    SELECT *, regexp_replace(CASE WHEN position = 1 THEN regexp_replace(raw_name, '^' || chr(65279), '') ELSE raw_name END,
                             '^[\s\x0B\x85\p{Z}]+|[\s\x0B\x85\p{Z}]+$', '', 'g') AS column_name
    FROM n
)
SELECT snap_id, file_name, CAST(position AS INTEGER) AS position, column_name, raw_name FROM (
    SELECT *, row_number() OVER (PARTITION BY snap_id, file_name, column_name ORDER BY position DESC) AS rn
    FROM c WHERE column_name <> ''
) t WHERE rn = 1
