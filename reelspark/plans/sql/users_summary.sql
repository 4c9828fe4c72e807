SELECT user_id, email, full_name, subscription_type, registration_date,
       (SELECT count(*) FROM devices WHERE user_id = users.user_id) AS device_count,
       (SELECT count(DISTINCT view_id) FROM viewing_history WHERE user_id = users.user_id)
           AS total_views
FROM users
