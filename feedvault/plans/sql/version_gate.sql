-- The refresh's plan: each delivery's first marker version against the greatest version of the
-- marker rows of earlier deliveries that would run, walked in snap_id order.
WITH RECURSIVE parsed AS (
    SELECT snap_id, row_no,
           CASE WHEN regexp_full_match(last_update, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                     AND substr(last_update, 12, 2) < '24'
                THEN TRY_CAST(last_update AS TIMESTAMP) END AS v
    FROM feed_versions
), markers AS (
    SELECT snap_id, arg_min(v, row_no) AS version, max(v) AS newest FROM parsed GROUP BY snap_id
), deliveries AS (
    SELECT snap_id, row_number() OVER (ORDER BY snap_id) AS i
    FROM (SELECT snap_id FROM feed_files UNION SELECT snap_id FROM feed_versions) s
), steps AS (
    SELECT d.i, d.snap_id, m.snap_id IS NOT NULL AS has_marker, m.version, m.newest
    FROM deliveries d LEFT JOIN markers m USING (snap_id)
), walk(i, snap_id, version, stored_max, decision, carried) AS (
    SELECT i, snap_id, version, CAST(NULL AS TIMESTAMP),
           CASE WHEN NOT has_marker THEN 'error' ELSE 'run' END,
           CASE WHEN has_marker THEN newest END
    FROM steps WHERE i = 1
    UNION ALL
    SELECT s.i, s.snap_id, s.version, w.carried,
           CASE WHEN NOT s.has_marker THEN 'error'
                WHEN w.carried IS NULL OR s.version IS NULL OR s.version > w.carried THEN 'run' ELSE 'skip' END,
           CASE WHEN s.has_marker AND (w.carried IS NULL OR s.version IS NULL OR s.version > w.carried)
                THEN CASE WHEN s.newest IS NULL THEN w.carried WHEN w.carried IS NULL THEN s.newest
                          ELSE greatest(w.carried, s.newest) END
                ELSE w.carried END
    FROM walk w JOIN steps s ON s.i = w.i + 1
)
SELECT snap_id, version, stored_max, decision FROM walk
