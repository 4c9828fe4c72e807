WITH judged AS (
    SELECT DISTINCT r.*, subscription_type,
           CASE WHEN users.user_id IS NULL THEN 'user_not_found'
                WHEN new_subscription IN ('basic', 'standard', 'premium') THEN 'applied'
                ELSE 'invalid_type' END AS status,
           if(status = 'applied', new_subscription, NULL) AS granted
    FROM subscription_requests r LEFT JOIN users ON users.user_id = r.user_id
)
SELECT request_id, user_id, requested_at, status,
       CASE WHEN status = 'applied'
            THEN coalesce(lag(granted IGNORE NULLS) OVER history, subscription_type)
       END AS old_subscription,
       new_subscription,
       coalesce(last_value(granted IGNORE NULLS) OVER (
           history ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
       ), subscription_type) AS final_subscription
FROM judged
WINDOW history AS (PARTITION BY user_id ORDER BY requested_at, request_id)
