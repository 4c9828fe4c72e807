WITH RECURSIVE views AS (SELECT DISTINCT * FROM viewing_history),
links AS (
    SELECT user_id, 1 AS chain_length, min(view_id) AS view_id FROM views GROUP BY user_id
    UNION ALL
    SELECT links.user_id, chain_length + 1, min(later.view_id)
    FROM links
    JOIN views this USING (view_id)
    JOIN views later ON later.user_id = this.user_id AND later.start_time > this.start_time
    WHERE chain_length < 3
    GROUP BY ALL
)
SELECT links.user_id, chain_length, full_name, view_id, start_time, title,
       first_value(title) OVER (PARTITION BY links.user_id ORDER BY chain_length) AS root_title
FROM links
JOIN users USING (user_id)
JOIN views USING (view_id)
LEFT JOIN movies ON movies.movie_id = views.movie_id
QUALIFY movies.movie_id IS NOT NULL
