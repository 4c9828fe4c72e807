WITH arrivals AS (
    SELECT device_id, coalesce(created_at::DATE, DATE '2025-02-28') AS day
    FROM viewing_history
    WHERE device_id <> 0
)
SELECT device_id, user_id, max(greatest(last_login_date, day)) AS last_login_date,
       count(day) > 0 AS touched
FROM devices LEFT JOIN arrivals USING (device_id)
GROUP BY device_id, user_id
