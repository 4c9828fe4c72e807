SELECT movie_id, title,
       count(*) AS total_views,
       avg(viewed_percentage)::DECIMAL(30, 11)::DECIMAL(12, 2) AS avg_completion_rate,
       max(start_time) AS last_view_at
FROM movies JOIN (SELECT DISTINCT * FROM viewing_history) USING (movie_id)
WHERE imdb_rating > 7
GROUP BY ALL
