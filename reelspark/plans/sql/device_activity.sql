SELECT device_id, device_name, device_type, full_name AS user_name, app_version, last_login_date,
       count(view_id) AS total_views,
       avg(viewed_percentage)::DECIMAL(30, 11)::DECIMAL(12, 2) AS avg_completion
FROM devices JOIN users USING (user_id) LEFT JOIN viewing_history USING (device_id)
GROUP BY ALL
