WITH favourite AS (
    SELECT v.user_id, device_name
    FROM viewing_history v JOIN devices USING (device_id)
    GROUP BY v.user_id, device_id, device_name
    QUALIFY row_number() OVER (PARTITION BY v.user_id ORDER BY count(*) DESC, device_id) = 1
)
SELECT user_id, full_name,
       count(view_id) AS total_views,
       sum(epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS total_watch_seconds,
       coalesce(device_name, 'No views') AS favorite_device
FROM users LEFT JOIN viewing_history USING (user_id) LEFT JOIN favourite USING (user_id)
GROUP BY ALL
