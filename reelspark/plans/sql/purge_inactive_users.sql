WITH inactive AS (SELECT user_id FROM users EXCEPT SELECT user_id FROM devices WHERE is_active),
lost_devices AS (SELECT device_id FROM devices SEMI JOIN inactive USING (user_id)),
everything(table_name, row_id, user_id, device_id) AS (
    SELECT 'users', user_id, user_id, NULL FROM users
    UNION ALL SELECT 'devices', device_id, user_id, NULL FROM devices
    UNION ALL SELECT 'payment_methods', payment_method_id, user_id, NULL FROM payment_methods
    UNION ALL SELECT 'viewing_history', view_id, user_id, device_id FROM viewing_history
    UNION ALL SELECT 'user_reviews', review_id, user_id, NULL FROM user_reviews
),
judged AS (
    SELECT table_name, row_id,
           CASE WHEN user_id IN (FROM inactive) THEN if(table_name = 'users', 'inactive', 'user')
                WHEN device_id IN (FROM lost_devices) THEN 'device' END AS cause
    FROM everything
)
SELECT *, count(*) AS copies FROM judged WHERE cause IS NOT NULL GROUP BY ALL
