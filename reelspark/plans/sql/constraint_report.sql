WITH judged AS (
    SELECT 'users' AS table_name, MAP {
        'user_id unique': row_number() OVER (PARTITION BY user_id) > 1,
        'email not_null': email IS NULL,
        'email unique': email IS NOT NULL AND row_number() OVER (PARTITION BY email) > 1,
        'email check': NOT regexp_matches(email, '@.*\.', 's'),
        'password_hash not_null': password_hash IS NULL,
        'password_hash length': length(password_hash) > 255,
        'full_name not_null': full_name IS NULL,
        'registration_date not_null': registration_date IS NULL,
        'registration_date check': registration_date NOT BETWEEN '2020-01-01' AND '2025-02-28',
        'subscription_type not_null': subscription_type IS NULL,
        'subscription_type length': length(subscription_type) > 20,
        'subscription_type check': subscription_type NOT IN ('basic', 'standard', 'premium'),
        'created_at check': created_at > '2025-02-28'
    } AS broken
    FROM users
    UNION ALL
    SELECT 'movies', MAP {
        'movie_id unique': row_number() OVER (PARTITION BY movie_id) > 1,
        'title not_null': title IS NULL,
        'title length': length(title) > 255,
        'director not_null': director IS NULL,
        'release_year check': release_year NOT BETWEEN 1900 AND 2030,
        'duration_minutes check': duration_minutes <= 0,
        'imdb_rating check': imdb_rating NOT BETWEEN 0 AND 10,
        'created_at check': created_at > '2025-02-28'
    }
    FROM movies
    UNION ALL
    SELECT 'devices', MAP {
        'device_id unique': row_number() OVER (PARTITION BY device_id) > 1,
        'user_id not_null': user_id IS NULL,
        'user_id foreign_key': user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users),
        'device_type not_null': device_type IS NULL,
        'device_type length': length(device_type) > 20,
        'device_type check': device_type NOT IN ('smarttv', 'phone', 'tablet', 'pc', 'console'),
        'device_name not_null': device_name IS NULL,
        'device_name length': length(device_name) > 255,
        'last_login_date check': last_login_date > '2025-02-28',
        'app_version not_null': app_version IS NULL,
        'app_version length': length(app_version) > 20,
        'created_at check': created_at > '2025-02-28'
    }
    FROM devices
    UNION ALL
    SELECT 'payment_methods', MAP {
        'payment_method_id unique': row_number() OVER (PARTITION BY payment_method_id) > 1,
        'user_id not_null': user_id IS NULL,
        'user_id foreign_key': user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users),
        'method_type not_null': method_type IS NULL,
        'method_type length': length(method_type) > 20,
        'method_type check':
            method_type NOT IN ('credit card', 'debit card', 'paypal', 'google pay', 'apple pay'),
        'card_last_digits check': card_last_digits < 1000,
        'added_date not_null': added_date IS NULL,
        'added_date check': added_date > '2025-02-28',
        'expiry_date check': expiry_date <= added_date,
        'created_at check': created_at > '2025-02-28'
    }
    FROM payment_methods
    UNION ALL
    SELECT 'viewing_history', MAP {
        'view_id unique': row_number() OVER (PARTITION BY view_id) > 1,
        'user_id not_null': user_id IS NULL,
        'user_id foreign_key': user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users),
        'movie_id not_null': movie_id IS NULL,
        'movie_id foreign_key':
            movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM movies),
        'device_id not_null': device_id IS NULL,
        'device_id foreign_key':
            device_id IS NOT NULL AND device_id NOT IN (SELECT device_id FROM devices),
        'start_time not_null': start_time IS NULL,
        'start_time check': start_time > '2025-02-28',
        'end_time check': end_time < start_time,
        'viewed_percentage not_null': viewed_percentage IS NULL,
        'viewed_percentage check': viewed_percentage NOT BETWEEN 0 AND 100,
        'created_at check': created_at > '2025-02-28'
    }
    FROM viewing_history
)
SELECT table_name,
       split_part(rule.key, ' ', 1) AS column_name,
       split_part(rule.key, ' ', 2) AS rule_kind,
       count(*) FILTER (rule.value) AS violations
FROM (SELECT table_name, unnest(map_entries(broken)) AS rule FROM judged)
GROUP BY ALL
