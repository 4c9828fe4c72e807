WITH cohorts AS (
    SELECT user_id, date_trunc('month', registration_date)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM users
)
SELECT cohort_month, date_diff('month', cohort_month, start_time)::INT AS month_offset, cohort_size,
       count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) / cohort_size AS retention
FROM cohorts JOIN viewing_history USING (user_id)
WHERE start_time >= cohort_month
GROUP BY cohort_month, month_offset, cohort_size
