WITH counted AS (
    SELECT first_day,
           (SELECT count(*) FROM users
            WHERE date_trunc('month', registration_date) = first_day) AS new_users,
           (SELECT count(*) FROM viewing_history
            WHERE date_trunc('month', start_time) = first_day) AS true_views
    FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) AS months(first_day)
)
SELECT month(first_day)::INT AS month_num, monthname(first_day) AS month_name, new_users,
       true_views * greatest(new_users, 1) AS total_views, true_views
FROM counted
