SELECT row_number() OVER (ORDER BY v.view_id) AS view_id, v.view_id AS source_view_id, user_id,
       m.new_id AS movie_id, d.new_id AS device_id, start_time, end_time, viewed_percentage,
       TIMESTAMP '2025-02-28' AS created_at
FROM viewing_history v
JOIN (SELECT movie_id, rank() OVER (ORDER BY movie_id) AS new_id FROM movies) m USING (movie_id)
JOIN (SELECT device_id, rank() OVER (ORDER BY device_id) AS new_id FROM devices) d USING (device_id)
