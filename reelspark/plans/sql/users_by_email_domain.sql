SELECT user_id, full_name, email, registration_date
FROM users
WHERE ends_with(email, '@postbox.example')
