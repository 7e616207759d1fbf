-- One report row per delivery and file: availability, header against the expected columns,
-- data rows and header width.
WITH expected(file_name, cols) AS (VALUES
    ('Last_update.csv', ['last_update']),
    ('Factions.csv', ['id', 'name', 'link']),
    ('Source.csv', ['id', 'name', 'type', 'edition', 'version', 'errata_date', 'errata_link']),
    ('Stratagems.csv', ['id', 'faction_id', 'name', 'type', 'cp_cost', 'legend', 'turn', 'phase', 'description', 'detachment']),
    ('Abilities.csv', ['id', 'name', 'legend', 'faction_id', 'description']),
    ('Enhancements.csv', ['id', 'faction_id', 'name', 'legend', 'description', 'cost', 'detachment']),
    ('Detachment_abilities.csv', ['id', 'faction_id', 'name', 'legend', 'description', 'detachment']),
    ('Datasheets.csv', ['id', 'name', 'faction_id', 'source_id', 'legend', 'role', 'loadout', 'transport', 'virtual', 'leader_head', 'leader_footer', 'damaged_w', 'damaged_description', 'link']),
    ('Datasheets_abilities.csv', ['datasheet_id', 'line', 'ability_id', 'model', 'name', 'description', 'type', 'parameter']),
    ('Datasheets_keywords.csv', ['datasheet_id', 'keyword', 'model', 'is_faction_keyword']),
    ('Datasheets_models.csv', ['datasheet_id', 'line', 'name', 'M', 'T', 'Sv', 'inv_sv', 'inv_sv_descr', 'W', 'Ld', 'OC', 'base_size', 'base_size_descr']),
    ('Datasheets_options.csv', ['datasheet_id', 'line', 'button', 'description']),
    ('Datasheets_wargear.csv', ['datasheet_id', 'line', 'line_in_wargear', 'dice', 'name', 'description', 'range', 'type', 'A', 'BS_WS', 'S', 'AP', 'D']),
    ('Datasheets_unit_composition.csv', ['datasheet_id', 'line', 'description']),
    ('Datasheets_models_cost.csv', ['datasheet_id', 'line', 'description', 'cost']),
    ('Datasheets_stratagems.csv', ['datasheet_id', 'stratagem_id']),
    ('Datasheets_enhancements.csv', ['datasheet_id', 'enhancement_id']),
    ('Datasheets_detachment_abilities.csv', ['datasheet_id', 'detachment_ability_id']),
    ('Datasheets_leader.csv', ['datasheet_id', 'attached_datasheet_id'])
),
names AS (
    SELECT snap_id, file_name,
           string_split(CASE WHEN starts_with(header, chr(65279)) THEN substr(header, 2) ELSE header END, '|') AS names
    FROM feed_files WHERE http_status = 200 AND header IS NOT NULL AND header <> ''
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
j AS (
    SELECT f.snap_id, f.file_name, f.http_status, f.header, coalesce(c.n, 0) AS rows, n.names,
           f.http_status <> 200 OR coalesce(f.header = '', false) AS failed,
           list_sort(list_distinct(list_filter(coalesce(e.cols, []), lambda x: NOT list_contains(n.names, x)))) AS missing,
           list_sort(list_distinct(list_filter(n.names, lambda x: NOT list_contains(coalesce(e.cols, []), x)))) AS extra
    FROM feed_files f
    LEFT JOIN counts c USING (snap_id, file_name)
    LEFT JOIN names n USING (snap_id, file_name)
    LEFT JOIN expected e ON e.file_name = f.file_name
)
SELECT snap_id, file_name,
       CASE WHEN failed THEN 'fail'
            WHEN rows = 0 OR len(coalesce(missing, [])) > 0 OR len(coalesce(extra, [])) > 0 THEN 'warning'
            ELSE 'pass' END AS state,
       rows,
       CASE WHEN failed THEN NULL ELSE CAST(len(names) AS INTEGER) END AS columns,
       CASE WHEN failed THEN CAST([] AS VARCHAR[]) ELSE coalesce(missing, CAST([] AS VARCHAR[])) END AS missing,
       CASE WHEN failed THEN CAST([] AS VARCHAR[]) ELSE coalesce(extra, CAST([] AS VARCHAR[])) END AS extra,
       CASE WHEN http_status <> 200 THEN 'unavailable' WHEN failed THEN 'empty file' END AS error
FROM j
