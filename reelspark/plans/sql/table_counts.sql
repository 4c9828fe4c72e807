SELECT count(*) FILTER (source = 'users') AS users_count,
       count(*) FILTER (source = 'movies') AS movies_count,
       count(*) FILTER (source = 'devices') AS devices_count,
       count(*) FILTER (source = 'payment_methods') AS payment_methods_count,
       count(*) FILTER (source = 'viewing_history') AS viewing_history_count
FROM (
    SELECT 'users' AS source FROM users
    UNION ALL SELECT 'movies' FROM movies
    UNION ALL SELECT 'devices' FROM devices
    UNION ALL SELECT 'payment_methods' FROM payment_methods
    UNION ALL SELECT 'viewing_history' FROM viewing_history
)
