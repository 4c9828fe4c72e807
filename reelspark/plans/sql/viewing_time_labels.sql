SELECT view_id, viewing_date, seconds AS duration_seconds,
       coalesce('date: ' || viewing_date || ', duration: ' || coalesce(
           printf('%s%02d:%02d:%02d', if(seconds < 0, '-', ''),
                  abs(seconds) // 3600, abs(seconds) // 60 % 60, abs(seconds) % 60),
           'None'
       ), 'null') AS label
FROM (
    SELECT DISTINCT view_id, start_time::DATE AS viewing_date,
           (epoch_us(end_time) - epoch_us(start_time)) // 1000000 AS seconds
    FROM viewing_history
)
