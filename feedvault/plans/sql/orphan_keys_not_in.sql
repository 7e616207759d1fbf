-- Raw datasheet faction ids missing from the same delivery's factions, under NOT IN rules.
SELECT DISTINCT d.snap_id, d.faction_id
FROM datasheets d
WHERE d.faction_id NOT IN (SELECT f.id FROM factions f WHERE f.snap_id = d.snap_id)
