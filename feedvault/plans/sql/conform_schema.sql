-- Each delivered file's cleaned names bound to its stored table's columns: names renamed as the
-- loaders rename them, unknown names (reject the file) and absent columns.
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
stored(file_name, cols) AS (VALUES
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
    ('Datasheets_models.csv', ['datasheet_id', 'line', 'name', 'm', 't', 'sv', 'inv_sv', 'inv_sv_descr', 'w', 'ld', 'oc', 'base_size', 'base_size_descr']),
    ('Datasheets_options.csv', ['datasheet_id', 'line', 'button', 'description']),
    ('Datasheets_wargear.csv', ['datasheet_id', 'line', 'line_in_wargear', 'dice', 'name', 'description', 'range', 'type', 'a', 'bs_ws', 's', 'ap', 'd']),
    ('Datasheets_unit_composition.csv', ['datasheet_id', 'line', 'description']),
    ('Datasheets_models_cost.csv', ['datasheet_id', 'line', 'description', 'cost']),
    ('Datasheets_stratagems.csv', ['datasheet_id', 'stratagem_id']),
    ('Datasheets_enhancements.csv', ['datasheet_id', 'enhancement_id']),
    ('Datasheets_detachment_abilities.csv', ['datasheet_id', 'detachment_ability_id']),
    ('Datasheets_leader.csv', ['datasheet_id', 'attached_datasheet_id'])
),
renames(file_name, src, dst) AS (VALUES
    ('Stratagems.csv', 'detachment_id', 'detachment'),
    ('Enhancements.csv', 'detachment_id', 'detachment'),
    ('Detachment_abilities.csv', 'detachment_id', 'detachment'),
    ('Datasheets_models.csv', 'M', 'm'),
    ('Datasheets_models.csv', 'T', 't'),
    ('Datasheets_models.csv', 'Sv', 'sv'),
    ('Datasheets_models.csv', 'W', 'w'),
    ('Datasheets_models.csv', 'Ld', 'ld'),
    ('Datasheets_models.csv', 'OC', 'oc'),
    ('Datasheets_wargear.csv', 'A', 'a'),
    ('Datasheets_wargear.csv', 'BS_WS', 'bs_ws'),
    ('Datasheets_wargear.csv', 'S', 's'),
    ('Datasheets_wargear.csv', 'AP', 'ap'),
    ('Datasheets_wargear.csv', 'D', 'd'),
    ('Datasheets_leader.csv', 'leader_id', 'datasheet_id'),
    ('Datasheets_leader.csv', 'attached_id', 'attached_datasheet_id')
),
bound AS (
    SELECT k.snap_id, k.file_name, list_distinct(list(coalesce(r.dst, k.column_name))) AS names
    FROM kept k LEFT JOIN renames r ON r.file_name = k.file_name AND r.src = k.column_name
    GROUP BY k.snap_id, k.file_name
), cmp AS (
    SELECT b.snap_id, b.file_name,
           list_sort(list_filter(b.names, lambda x: NOT list_contains(coalesce(s.cols, []), x))) AS unknown,
           list_sort(list_distinct(list_filter(coalesce(s.cols, []), lambda x: NOT list_contains(b.names, x)))) AS absent
    FROM bound b LEFT JOIN stored s USING (file_name)
)
SELECT snap_id, file_name, unknown, absent, len(unknown) = 0 AS accepted FROM cmp
