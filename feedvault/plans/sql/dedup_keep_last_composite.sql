-- The last keywords row by row_no for each (datasheet_id, keyword) within each delivery.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY snap_id, datasheet_id, keyword ORDER BY row_no DESC) AS rn
    FROM datasheet_keywords
) t WHERE rn = 1
