-- The whole event with the greatest event_id for each user (NULL users form one group).
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_id DESC) AS rn FROM events
) t WHERE rn = 1
