WITH frequent AS (
    SELECT user_id FROM users JOIN viewing_history USING (user_id) GROUP BY ALL HAVING count(*) > 10
),
unrated AS (SELECT movie_id FROM movies WHERE coalesce(imdb_rating, 0) = 0),
inactive AS (SELECT user_id FROM users EXCEPT SELECT user_id FROM devices WHERE is_active),
lost_devices AS (SELECT device_id FROM devices SEMI JOIN inactive USING (user_id)),
effects(step_no, table_name, inserted, updated, deleted) AS (
    SELECT 1, 'movies', 1, 0, 0
    UNION ALL SELECT 2, 'payment_methods', count(*), 0, 0 FROM frequent
    UNION ALL SELECT 3, 'users', 0, count(*), 0 FROM users WHERE user_id = 1
    UNION ALL SELECT 4, 'viewing_history', 0, count(*), 0
    FROM viewing_history
    WHERE view_id = (SELECT min(view_id) FROM viewing_history WHERE user_id = 1)
    UNION ALL SELECT 5, 'movies', 0, 0, count(*) FROM unrated
    UNION ALL SELECT 5, 'viewing_history', 0, 0, count(*)
    FROM viewing_history SEMI JOIN unrated USING (movie_id)
    UNION ALL SELECT 6, 'users', 0, 0, count(*) FROM inactive
    UNION ALL SELECT 6, 'devices', 0, 0, count(*) FROM lost_devices
    UNION ALL SELECT 6, 'payment_methods', 0, 0, count(*)
    FROM (SELECT user_id FROM payment_methods UNION ALL FROM frequent)
    SEMI JOIN inactive USING (user_id)
    UNION ALL SELECT 6, 'viewing_history', 0, 0, count(*)
    FROM viewing_history ANTI JOIN unrated USING (movie_id)
    WHERE user_id IN (FROM inactive) OR device_id IN (FROM lost_devices)
),
sizes(table_name, size) AS (
    SELECT 'users', count(*) FROM users
    UNION ALL SELECT 'movies', count(*) FROM movies
    UNION ALL SELECT 'devices', count(*) FROM devices
    UNION ALL SELECT 'payment_methods', count(*) FROM payment_methods
    UNION ALL SELECT 'viewing_history', count(*) FROM viewing_history
)
SELECT step_no, table_name,
       coalesce(inserted, 0) AS inserted_rows,
       coalesce(updated, 0) AS updated_rows,
       coalesce(deleted, 0) AS deleted_rows,
       (size + sum(inserted_rows - deleted_rows) OVER so_far)::BIGINT AS rows_after
FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS step_no FROM sizes)
LEFT JOIN effects USING (step_no, table_name)
WINDOW so_far AS (PARTITION BY table_name ORDER BY step_no)
