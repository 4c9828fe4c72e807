WITH planned AS (
    SELECT v.*, (
               SELECT plan_name
               FROM plan_periods p
               WHERE p.user_id = v.user_id AND plan_name IS NOT NULL
                 AND (valid_from_dttm <= start_time::DATE) IS NOT FALSE
                 AND (start_time::DATE <= valid_to_dttm) IS NOT FALSE
               ORDER BY valid_from_dttm DESC NULLS LAST, plan_name
               LIMIT 1
           ) AS plan
    FROM (SELECT DISTINCT * FROM viewing_history WHERE start_time IS NOT NULL) AS v
)
SELECT date_trunc('month', start_time)::DATE AS month_start, coalesce(plan, 'none') AS plan_name,
       count(*) AS view_count,
       count(DISTINCT user_id) AS viewer_count,
       avg(viewed_percentage) AS avg_completion
FROM planned
GROUP BY ALL
