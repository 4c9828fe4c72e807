WITH running AS (
    FROM viewing_history WHERE device_id IS NOT NULL AND end_time > start_time
)
SELECT moments.user_id, count(DISTINCT device_id) AS peak_devices, peak_at
FROM (SELECT DISTINCT user_id, start_time AS peak_at FROM running) AS moments
JOIN running ON running.user_id = moments.user_id AND start_time <= peak_at AND peak_at < end_time
GROUP BY moments.user_id, peak_at
QUALIFY row_number() OVER (PARTITION BY moments.user_id ORDER BY peak_devices DESC, peak_at) = 1
