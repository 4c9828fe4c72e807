WITH checked AS (
    SELECT signup_id, email, full_name,
           coalesce(registration_date, DATE '2025-02-28') AS day,
           coalesce(subscription_type, 'basic') AS plan,
           CASE WHEN email IS NULL OR full_name IS NULL THEN 'missing_value'
                WHEN NOT regexp_matches(email, '@.*\.', 's') THEN 'bad_email'
                WHEN day NOT BETWEEN '2020-01-01' AND '2025-02-28' THEN 'bad_date'
                WHEN plan NOT IN ('basic', 'standard', 'premium') THEN 'bad_subscription'
                WHEN email IN (SELECT email FROM users) THEN 'duplicate_email' END AS fault
    FROM signups
),
judged AS (
    SELECT *, fault IS NULL
              AND row_number() OVER (PARTITION BY email, fault ORDER BY signup_id) = 1 AS created
    FROM checked
)
SELECT signup_id,
       if(created, 'created', coalesce(fault, 'duplicate_email')) AS status,
       if(created, row_number() OVER (PARTITION BY created ORDER BY signup_id), NULL)
           + (SELECT coalesce(max(user_id), 0) FROM users) AS user_id,
       email,
       if(created, 'temp_password_hash', NULL) AS password_hash,
       full_name,
       day AS registration_date,
       plan AS subscription_type,
       if(created, 0::BIGINT, NULL) AS device_count,
       if(created, 0::BIGINT, NULL) AS total_views
FROM judged
