WITH latest AS (
    SELECT DISTINCT ON (user_id) user_id, new_subscription
    FROM subscription_requests
    WHERE new_subscription IN ('basic', 'standard', 'premium')
    ORDER BY requested_at DESC, request_id DESC
)
SELECT row_number() OVER (ORDER BY user_id) AS log_id, user_id,
       subscription_type AS old_subscription, new_subscription, TIMESTAMP '2025-02-28' AS changed_at
FROM users JOIN latest USING (user_id)
WHERE subscription_type <> new_subscription
