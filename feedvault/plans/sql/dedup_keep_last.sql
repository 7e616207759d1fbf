-- The last datasheets row by row_no for each id within each delivery.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY snap_id, id ORDER BY row_no DESC) AS rn FROM datasheets
) t WHERE rn = 1
