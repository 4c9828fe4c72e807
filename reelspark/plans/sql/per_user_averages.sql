SELECT avg(views) AS avg_views_per_user, avg(completion) AS avg_view_percentage
FROM (
    SELECT count(*) AS views, avg(viewed_percentage) AS completion
    FROM viewing_history
    WHERE user_id IS NOT NULL
    GROUP BY user_id
)
