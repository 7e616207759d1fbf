-- Delivery 2's last row per datasheet id merged into delivery 1's.
WITH a AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY row_no DESC) AS rn
                   FROM datasheets WHERE snap_id = 1) t WHERE rn = 1
), b AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY row_no DESC) AS rn
                   FROM datasheets WHERE snap_id = 2) t WHERE rn = 1
)
SELECT coalesce(b.id, a.id) AS id, CASE WHEN b.id IS NOT NULL THEN 'B' ELSE 'A' END AS source,
       CASE WHEN b.id IS NOT NULL THEN b.name ELSE a.name END AS name,
       CASE WHEN b.id IS NOT NULL THEN b.faction_id ELSE a.faction_id END AS faction_id,
       CASE WHEN b.id IS NOT NULL THEN b.source_id ELSE a.source_id END AS source_id,
       CASE WHEN b.id IS NOT NULL THEN b.legend ELSE a.legend END AS legend,
       CASE WHEN b.id IS NOT NULL THEN b.role ELSE a.role END AS role,
       CASE WHEN b.id IS NOT NULL THEN b.loadout ELSE a.loadout END AS loadout,
       CASE WHEN b.id IS NOT NULL THEN b.transport ELSE a.transport END AS transport,
       CASE WHEN b.id IS NOT NULL THEN b.virtual ELSE a.virtual END AS virtual,
       CASE WHEN b.id IS NOT NULL THEN b.leader_head ELSE a.leader_head END AS leader_head,
       CASE WHEN b.id IS NOT NULL THEN b.leader_footer ELSE a.leader_footer END AS leader_footer,
       CASE WHEN b.id IS NOT NULL THEN b.damaged_w ELSE a.damaged_w END AS damaged_w,
       CASE WHEN b.id IS NOT NULL THEN b.damaged_description ELSE a.damaged_description END AS damaged_description,
       CASE WHEN b.id IS NOT NULL THEN b.link ELSE a.link END AS link
FROM a FULL OUTER JOIN b ON a.id = b.id
