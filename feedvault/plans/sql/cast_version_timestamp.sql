-- Version markers: exactly 'yyyy-MM-dd HH:mm:ss' forming a real date and time of day.
SELECT raw,
       CASE WHEN regexp_full_match(raw, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 AND substr(raw, 12, 2) < '24'
            THEN TRY_CAST(raw AS TIMESTAMP) END AS value
FROM (SELECT DISTINCT last_update AS raw FROM feed_versions) t
