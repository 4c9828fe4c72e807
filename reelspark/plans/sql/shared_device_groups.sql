WITH RECURSIVE ties AS (
    FROM (
        SELECT user_id, device_id FROM devices
        UNION
        SELECT user_id, device_id FROM viewing_history
    ) SEMI JOIN users USING (user_id)
),
reach(user_id, reached) AS (
    SELECT user_id, user_id FROM users
    UNION
    SELECT reach.user_id, other.user_id
    FROM reach
    JOIN ties own ON own.user_id = reached
    JOIN ties other ON other.device_id = own.device_id
)
SELECT user_id, min(reached) AS group_id, count(*) AS group_size
FROM reach
GROUP BY user_id
