WITH active AS (FROM devices WHERE is_active),
numbered AS (SELECT *, row_number() OVER () AS view_row FROM viewing_history)
SELECT users.user_id, full_name, email, subscription_type, registration_date,
       count(view_row) AS total_views,
       avg(viewed_percentage) AS avg_percentage,
       min(viewed_percentage) AS min_percentage,
       max(viewed_percentage) AS max_percentage,
       count(active.device_id) AS device_count,
       count(payment_method_id) AS payment_method_count,
       count(DISTINCT view_row) AS true_views,
       count(DISTINCT active.device_id) AS true_devices,
       count(DISTINCT payment_method_id) AS true_payment_methods
FROM users
LEFT JOIN numbered USING (user_id)
LEFT JOIN active USING (user_id)
LEFT JOIN payment_methods USING (user_id)
GROUP BY ALL
