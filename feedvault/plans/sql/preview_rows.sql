-- The first three rows of every delivered file with rows, one row per kept column, values
-- over 50 characters shortened to their first 47 and '...'.
WITH f AS (
    SELECT snap_id, file_name, string_split(header, '|') AS names FROM feed_files
    WHERE http_status = 200 AND header IS NOT NULL AND header <> ''
), n AS (
    SELECT snap_id, file_name, unnest(names) AS raw_name, generate_subscripts(names, 1) AS position FROM f
), c AS (
    SELECT *, regexp_replace(CASE WHEN position = 1 THEN regexp_replace(raw_name, '^' || chr(65279), '') ELSE raw_name END,
                             '^[\s\x0B\x85\p{Z}]+|[\s\x0B\x85\p{Z}]+$', '', 'g') AS column_name
    FROM n
),
kept AS (
    SELECT snap_id, file_name, CAST(position AS INTEGER) AS position, column_name, raw_name FROM (
    SELECT *, row_number() OVER (PARTITION BY snap_id, file_name, column_name ORDER BY position DESC) AS rn
    FROM c WHERE column_name <> ''
) t WHERE rn = 1
),
cells AS (
    SELECT snap_id, row_no, 'Last_update.csv' AS file_name, column_name, v FROM feed_versions UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (snap_id, row_no))))
    UNION ALL SELECT snap_id, row_no, 'Factions.csv' AS file_name, column_name, v FROM factions UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (snap_id, row_no))))
    UNION ALL SELECT snap_id, row_no, 'Source.csv' AS file_name, column_name, v FROM rulebooks UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (snap_id, row_no))))
    UNION ALL SELECT snap_id, row_no, 'Stratagems.csv' AS file_name, column_name, v FROM stratagems UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (snap_id, row_no))))
    UNION ALL SELECT snap_id, row_no, 'Abilities.csv' AS file_name, column_name, v FROM abilities UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (snap_id, row_no))))
    UNION ALL SELECT snap_id, row_no, 'Datasheets.csv' AS file_name, column_name, v FROM datasheets UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (snap_id, row_no))))
    UNION ALL SELECT snap_id, row_no, 'Datasheets_abilities.csv' AS file_name, column_name, v FROM datasheet_abilities UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (snap_id, row_no))))
    UNION ALL SELECT snap_id, row_no, 'Datasheets_keywords.csv' AS file_name, column_name, v FROM datasheet_keywords UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (snap_id, row_no))))
    UNION ALL SELECT snap_id, row_no, 'Datasheets_wargear.csv' AS file_name, column_name, v FROM datasheet_wargear UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (snap_id, row_no))))
    UNION ALL SELECT snap_id, row_no, 'Datasheets_stratagems.csv' AS file_name, column_name, v FROM datasheet_stratagems UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (snap_id, row_no))))
    UNION ALL SELECT snap_id, row_no, 'Datasheets_leader.csv' AS file_name, column_name, v FROM datasheet_leaders UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (snap_id, row_no))))
),
ranked AS (
    SELECT *, dense_rank() OVER (PARTITION BY snap_id, file_name ORDER BY row_no) AS row_rank FROM cells
)
SELECT r.snap_id, r.file_name, CAST(r.row_rank AS INTEGER) AS row_rank, k.position, r.column_name,
       CASE WHEN length(r.v) > 50 THEN substr(r.v, 1, 47) || '...' ELSE r.v END AS value
FROM ranked r JOIN kept k ON k.snap_id = r.snap_id AND k.file_name = r.file_name AND k.column_name = r.column_name
WHERE r.row_rank <= 3
