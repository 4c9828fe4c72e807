SELECT user_id, full_name, email, subscription_type
FROM users ANTI JOIN (FROM devices WHERE is_active) USING (user_id)
