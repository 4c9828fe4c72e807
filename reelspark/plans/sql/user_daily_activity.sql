SELECT user_id, start_time::DATE AS period_date,
       count(*) AS view_count,
       sum(epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS total_seconds,
       coalesce(avg(viewed_percentage), 0) AS avg_completion
FROM viewing_history
WHERE user_id IS NOT NULL
GROUP BY ALL
