WITH owned AS (SELECT user_id, count(*) AS devices FROM devices GROUP BY user_id)
SELECT user_id, full_name, email, subscription_type, registration_date,
       coalesce(devices, 0) AS devices_count,
       count(view_id) AS total_views,
       max(start_time) AS last_watch_date
FROM users LEFT JOIN owned USING (user_id) LEFT JOIN viewing_history USING (user_id)
WHERE subscription_type = 'premium'
GROUP BY ALL
