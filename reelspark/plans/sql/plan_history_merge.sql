WITH last_of_day AS (
    SELECT user_id, new_subscription AS plan_name, requested_at::DATE AS day
    FROM subscription_requests
    WHERE new_subscription IN ('basic', 'standard', 'premium')
      AND user_id IN (SELECT user_id FROM users)
    QUALIFY row_number() OVER (PARTITION BY user_id, day ORDER BY requested_at DESC, request_id DESC) = 1
),
opened AS (
    FROM last_of_day
    QUALIFY plan_name IS DISTINCT FROM lag(plan_name) OVER (PARTITION BY user_id ORDER BY day)
),
stored AS (
    SELECT *, cut IS NOT NULL AND (valid_to_dttm IS NULL OR valid_to_dttm >= cut) AS closes
    FROM plan_periods
    LEFT JOIN (SELECT user_id, min(day) AS cut FROM opened GROUP BY user_id) USING (user_id)
    WHERE cut IS NULL OR valid_from_dttm IS NULL OR valid_from_dttm < cut
)
SELECT user_id, plan_name, valid_from_dttm, if(closes, cut - 1, valid_to_dttm) AS valid_to_dttm,
       if(closes, 'closed', 'kept') AS row_state
FROM stored
UNION ALL
SELECT user_id, plan_name, day,
       lead(day - 1, 1, DATE '5999-12-31') OVER (PARTITION BY user_id ORDER BY day), 'opened'
FROM opened
