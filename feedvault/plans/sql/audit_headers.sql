-- Raw header names (one leading byte-order mark removed) against the expected columns.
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
cmp AS (
    SELECT n.snap_id, n.file_name,
           list_sort(list_distinct(list_filter(coalesce(e.cols, []), lambda x: NOT list_contains(n.names, x)))) AS missing,
           list_sort(list_distinct(list_filter(n.names, lambda x: NOT list_contains(coalesce(e.cols, []), x)))) AS extra
    FROM names n LEFT JOIN expected e USING (file_name)
)
SELECT snap_id, file_name, missing, extra, len(missing) = 0 AND len(extra) = 0 AS matches FROM cmp
