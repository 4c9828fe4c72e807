SELECT device_id, user_id, if(touched, DATE '2025-02-28', last_login_date) AS last_login_date,
       touched
FROM (
    SELECT *, EXISTS (
               FROM viewing_history WHERE device_id = devices.device_id AND device_id <> 0
           ) AS touched
    FROM devices
)
