SELECT DISTINCT ON (user_id, movie_id, start_time, device_id) *
FROM viewing_history
ORDER BY view_id
