-- Which delivered files were read, and how many data rows each gave.
WITH counts AS (
    SELECT snap_id, 'Last_update.csv' AS file_name, count(*) AS n FROM feed_versions GROUP BY ALL
    UNION ALL SELECT snap_id, 'Factions.csv', count(*) FROM factions GROUP BY ALL
    UNION ALL SELECT snap_id, 'Source.csv', count(*) FROM rulebooks GROUP BY ALL
    UNION ALL SELECT snap_id, 'Stratagems.csv', count(*) FROM stratagems GROUP BY ALL
    UNION ALL SELECT snap_id, 'Abilities.csv', count(*) FROM abilities GROUP BY ALL
    UNION ALL SELECT snap_id, 'Datasheets.csv', count(*) FROM datasheets GROUP BY ALL
    UNION ALL SELECT snap_id, 'Datasheets_abilities.csv', count(*) FROM datasheet_abilities GROUP BY ALL
    UNION ALL SELECT snap_id, 'Datasheets_keywords.csv', count(*) FROM datasheet_keywords GROUP BY ALL
    UNION ALL SELECT snap_id, 'Datasheets_wargear.csv', count(*) FROM datasheet_wargear GROUP BY ALL
    UNION ALL SELECT snap_id, 'Datasheets_stratagems.csv', count(*) FROM datasheet_stratagems GROUP BY ALL
    UNION ALL SELECT snap_id, 'Datasheets_leader.csv', count(*) FROM datasheet_leaders GROUP BY ALL
), states AS (
    SELECT f.snap_id, f.file_name,
           CASE WHEN f.http_status <> 200 THEN 'unavailable'
                WHEN f.header = '' OR coalesce(c.n, 0) = 0 THEN 'no rows' ELSE 'read' END AS state,
           coalesce(c.n, 0) AS n
    FROM feed_files f LEFT JOIN counts c USING (snap_id, file_name)
)
SELECT snap_id, file_name, state, CASE WHEN state = 'read' THEN n ELSE 0 END AS rows FROM states
