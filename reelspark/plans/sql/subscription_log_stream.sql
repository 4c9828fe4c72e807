SELECT request_id, user_id,
       coalesce(lag(new_subscription) OVER history, subscription_type) AS old_subscription,
       new_subscription, requested_at AS changed_at, requested_by AS changed_by
FROM (SELECT DISTINCT * FROM subscription_requests) JOIN users USING (user_id)
WHERE new_subscription IN ('basic', 'standard', 'premium')
WINDOW history AS (PARTITION BY user_id ORDER BY requested_at, request_id)
QUALIFY old_subscription <> new_subscription
