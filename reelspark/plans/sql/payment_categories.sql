SELECT payment_method_id, full_name, method_type,
       CASE WHEN method_type IN ('credit card', 'debit card') THEN 'bank card'
            WHEN method_type = 'paypal' THEN 'e-wallet'
            WHEN method_type IN ('google pay', 'apple pay') THEN 'mobile payment'
            ELSE 'other payment' END AS payment_category,
       card_last_digits, is_default
FROM payment_methods JOIN users USING (user_id)
