-- Per delivery and file: rows, kept columns, '' and NULL fields over the kept columns, the
-- longest value in characters, and success, warning (no rows) or failure.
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
counts AS (
    SELECT snap_id, 'Last_update.csv' AS file_name, count(*) AS n FROM feed_versions GROUP BY ALL
    UNION ALL SELECT snap_id, 'Factions.csv' AS file_name, count(*) AS n FROM factions GROUP BY ALL
    UNION ALL SELECT snap_id, 'Source.csv' AS file_name, count(*) AS n FROM rulebooks GROUP BY ALL
    UNION ALL SELECT snap_id, 'Stratagems.csv' AS file_name, count(*) AS n FROM stratagems GROUP BY ALL
    UNION ALL SELECT snap_id, 'Abilities.csv' AS file_name, count(*) AS n FROM abilities GROUP BY ALL
    UNION ALL SELECT snap_id, 'Datasheets.csv' AS file_name, count(*) AS n FROM datasheets GROUP BY ALL
    UNION ALL SELECT snap_id, 'Datasheets_abilities.csv' AS file_name, count(*) AS n FROM datasheet_abilities GROUP BY ALL
    UNION ALL SELECT snap_id, 'Datasheets_keywords.csv' AS file_name, count(*) AS n FROM datasheet_keywords GROUP BY ALL
    UNION ALL SELECT snap_id, 'Datasheets_wargear.csv' AS file_name, count(*) AS n FROM datasheet_wargear GROUP BY ALL
    UNION ALL SELECT snap_id, 'Datasheets_stratagems.csv' AS file_name, count(*) AS n FROM datasheet_stratagems GROUP BY ALL
    UNION ALL SELECT snap_id, 'Datasheets_leader.csv' AS file_name, count(*) AS n FROM datasheet_leaders GROUP BY ALL
),
width AS (SELECT snap_id, file_name, CAST(count(*) AS INTEGER) AS w FROM kept GROUP BY ALL),
stats AS (
    SELECT c.snap_id, c.file_name, count(*) FILTER (WHERE c.v = '') AS empty_fields,
           count(*) FILTER (WHERE c.v IS NULL) AS null_fields, CAST(max(length(c.v)) AS INTEGER) AS max_length
    FROM cells c JOIN kept k ON k.snap_id = c.snap_id AND k.file_name = c.file_name AND k.column_name = c.column_name
    GROUP BY ALL
)
SELECT f.snap_id, f.file_name, coalesce(n.n, 0) AS rows,
       CASE WHEN f.http_status <> 200 OR coalesce(f.header = '', false) THEN NULL ELSE coalesce(w.w, 0) END AS columns,
       CASE WHEN coalesce(n.n, 0) > 0 THEN coalesce(s.empty_fields, 0) ELSE 0 END AS empty_fields,
       CASE WHEN coalesce(n.n, 0) > 0 THEN coalesce(s.null_fields, 0) ELSE 0 END AS null_fields,
       CASE WHEN coalesce(n.n, 0) > 0 THEN s.max_length END AS max_length,
       CASE WHEN f.http_status <> 200 OR coalesce(f.header = '', false) THEN 'failure'
            WHEN coalesce(n.n, 0) = 0 THEN 'warning' ELSE 'success' END AS outcome
FROM feed_files f
LEFT JOIN counts n USING (snap_id, file_name)
LEFT JOIN width w USING (snap_id, file_name)
LEFT JOIN stats s USING (snap_id, file_name)
