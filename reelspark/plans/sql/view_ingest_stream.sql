SELECT DISTINCT view_id, user_id, movie_id, device_id, start_time,
       CASE WHEN user_id IS NULL OR movie_id IS NULL OR device_id IS NULL
                 OR start_time IS NULL OR viewed_percentage IS NULL THEN 'missing_value'
            WHEN greatest(start_time, created_at) > '2025-02-28'
                 OR end_time < start_time THEN 'bad_time'
            WHEN viewed_percentage NOT BETWEEN 0 AND 100 THEN 'bad_percentage'
            WHEN user_id NOT IN (SELECT user_id FROM users) THEN 'unknown_user'
            WHEN movie_id NOT IN (SELECT movie_id FROM movies) THEN 'unknown_movie'
            WHEN device_id NOT IN (SELECT device_id FROM devices) THEN 'unknown_device'
            ELSE 'accepted' END AS status
FROM viewing_history
