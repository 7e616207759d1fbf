-- Feed quality metrics per delivery over the raw rows; 0 where nothing qualifies.
WITH deliveries AS (SELECT DISTINCT snap_id FROM feed_files),
ids AS (SELECT DISTINCT snap_id, id FROM datasheets),
alias AS (
    SELECT DISTINCT snap_id FROM feed_files
    WHERE file_name = 'Datasheets_leader.csv' AND http_status = 200
      AND list_contains(list_transform(string_split(header, '|'), lambda x: trim(x, ' ' || chr(9) || chr(10) || chr(13) || chr(65279))), 'leader_id')
),
children AS (
    SELECT snap_id, datasheet_id FROM datasheet_abilities
    UNION ALL SELECT snap_id, datasheet_id FROM datasheet_keywords
    UNION ALL SELECT snap_id, datasheet_id FROM datasheet_wargear
    UNION ALL SELECT snap_id, datasheet_id FROM datasheet_stratagems
    UNION ALL SELECT l.snap_id, CASE WHEN a.snap_id IS NOT NULL THEN l.leader_id ELSE l.datasheet_id END
              FROM datasheet_leaders l LEFT JOIN alias a USING (snap_id)
),
int_text AS (
    SELECT snap_id,
           regexp_full_match(coalesce(regexp_replace(line, '^\s+|\s+$', '', 'g'), ''), '[+-]?[0-9]+(_[0-9]+)*')
           AND regexp_full_match(coalesce(regexp_replace(line_in_wargear, '^\s+|\s+$', '', 'g'), ''), '[+-]?[0-9]+(_[0-9]+)*') AS ok
    FROM datasheet_wargear
),
m AS (
    SELECT snap_id, 'repeated_datasheet_ids' AS metric, count(*) - count(DISTINCT id) AS value FROM datasheets GROUP BY ALL
    UNION ALL SELECT snap_id, 'empty_faction_ids', count(*) FILTER (WHERE faction_id = '') FROM datasheets GROUP BY ALL
    UNION ALL SELECT snap_id, 'odd_booleans', count(*) FILTER (WHERE virtual IS NOT NULL AND virtual NOT IN ('true', 'false')) FROM datasheets GROUP BY ALL
    UNION ALL SELECT snap_id, 'odd_booleans', count(*) FILTER (WHERE is_faction_keyword IS NOT NULL AND is_faction_keyword NOT IN ('true', 'false')) FROM datasheet_keywords GROUP BY ALL
    UNION ALL SELECT snap_id, 'short_datasheet_rows', count(*) FILTER (WHERE id IS NULL OR name IS NULL OR faction_id IS NULL
        OR source_id IS NULL OR legend IS NULL OR role IS NULL OR loadout IS NULL OR transport IS NULL OR virtual IS NULL
        OR leader_head IS NULL OR leader_footer IS NULL OR damaged_w IS NULL OR damaged_description IS NULL OR link IS NULL)
        FROM datasheets GROUP BY ALL
    UNION ALL SELECT c.snap_id, 'orphan_child_rows', count(*) FROM children c
        WHERE NOT EXISTS (SELECT 1 FROM ids i WHERE i.snap_id = c.snap_id AND i.id = c.datasheet_id) GROUP BY ALL
    UNION ALL SELECT snap_id, 'bad_line_numbers', count(*) FILTER (WHERE NOT ok) FROM int_text GROUP BY ALL
    UNION ALL SELECT a.snap_id, 'unknown_ability_refs', count(*) FROM datasheet_abilities a
        WHERE a.ability_id IS NOT NULL AND a.ability_id <> ''
          AND NOT EXISTS (SELECT 1 FROM abilities b WHERE b.snap_id = a.snap_id AND b.id = a.ability_id) GROUP BY ALL
),
names AS (SELECT unnest(['repeated_datasheet_ids', 'empty_faction_ids', 'odd_booleans', 'short_datasheet_rows',
                         'orphan_child_rows', 'bad_line_numbers', 'unknown_ability_refs']) AS metric)
SELECT d.snap_id, n.metric, coalesce(sum(m.value), 0) AS value
FROM deliveries d CROSS JOIN names n LEFT JOIN m ON m.snap_id = d.snap_id AND m.metric = n.metric
GROUP BY d.snap_id, n.metric
