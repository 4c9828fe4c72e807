WITH views AS (
    SELECT DISTINCT view_id, user_id, movie_id, start_time, greatest(start_time, end_time) AS ends
    FROM viewing_history
    WHERE user_id IS NOT NULL AND start_time IS NOT NULL
),
paused AS (
    SELECT *, start_time > INTERVAL 30 MINUTE + max(ends) OVER (
               PARTITION BY user_id ORDER BY start_time, view_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS after_pause
    FROM views
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY start_time) AS nth
    FROM paused
)
SELECT user_id, min(start_time) AS session_start, max(ends) AS session_end,
       count(*) AS view_count, count(DISTINCT movie_id) AS movie_count
FROM numbered
GROUP BY user_id, nth
