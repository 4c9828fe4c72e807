SELECT row_number() OVER (ORDER BY registration_date DESC NULLS FIRST, user_id) AS list_position,
       user_id, email, full_name, registration_date
FROM users
WHERE subscription_type = 'premium'
