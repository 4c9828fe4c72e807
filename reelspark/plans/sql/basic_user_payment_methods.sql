SELECT payment_method_id, full_name, method_type, card_last_digits
FROM payment_methods JOIN users USING (user_id)
WHERE subscription_type = 'basic'
