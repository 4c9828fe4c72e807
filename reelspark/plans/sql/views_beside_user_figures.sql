SELECT user_id, view_id, viewed_percentage,
       count(*) OVER same_user AS user_views,
       avg(viewed_percentage) OVER same_user AS avg_percentage,
       min(viewed_percentage) OVER same_user AS min_percentage,
       max(viewed_percentage) OVER same_user AS max_percentage
FROM viewing_history
WHERE user_id IS NOT NULL
WINDOW same_user AS (PARTITION BY user_id)
