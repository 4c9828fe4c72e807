SELECT user_id, full_name, email, registration_date, subscription_type
FROM users
WHERE subscription_type = 'premium' AND registration_date > DATE '2023-01-01'
