SELECT start_time::DATE AS view_date, coalesce(device_type, 'unknown') AS device_type,
       count(*) AS view_count,
       sum(greatest(epoch_us(end_time) - epoch_us(start_time), 0)) / 1e6 AS watch_seconds,
       count(*) FILTER (v.created_at > start_time + INTERVAL 1 HOUR) AS late_views
FROM (SELECT DISTINCT * FROM viewing_history WHERE start_time IS NOT NULL) AS v
LEFT JOIN devices USING (device_id)
GROUP BY ALL
