WITH views AS NOT MATERIALIZED (
    SELECT view_id, user_id, movie_id, device_id, start_time, end_time FROM viewing_history
)
SELECT 'archive' AS stored_in, row_number() OVER () AS archive_id, *,
       TIMESTAMP '2025-02-28' AS archived_at
FROM views WHERE date_trunc('month', start_time) = DATE '2024-04-01'
UNION ALL
SELECT 'live', NULL, *, NULL
FROM views WHERE date_trunc('month', start_time) IS DISTINCT FROM DATE '2024-04-01'
