SELECT (SELECT coalesce(max(payment_method_id), 0) FROM payment_methods)
           + row_number() OVER (ORDER BY user_id) AS payment_method_id,
       user_id,
       'credit card' AS method_type,
       9999::DECIMAL(4, 0) AS card_last_digits,
       false AS is_default,
       DATE '2025-02-28' AS added_date,
       DATE '2027-02-28' AS expiry_date,
       TIMESTAMP '2025-02-28' AS created_at
FROM users JOIN viewing_history USING (user_id)
GROUP BY user_id
HAVING count(*) > 10
