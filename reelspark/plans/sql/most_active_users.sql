SELECT 'most active user' AS criteria, user_id, full_name, count(*) AS view_count
FROM users JOIN viewing_history USING (user_id)
GROUP BY user_id, full_name
QUALIFY rank() OVER (ORDER BY count(*) DESC) = 1
