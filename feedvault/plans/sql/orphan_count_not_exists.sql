-- Datasheets rows per delivery whose raw faction id has no faction row there, under NOT EXISTS rules.
SELECT d.snap_id,
       count(*) FILTER (WHERE NOT EXISTS (
           SELECT 1 FROM factions f WHERE f.snap_id = d.snap_id AND f.id = d.faction_id)) AS orphaned_datasheets
FROM datasheets d
GROUP BY d.snap_id
