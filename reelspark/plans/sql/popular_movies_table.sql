SELECT movie_id, title, director, imdb_rating,
       count(*) AS total_views,
       avg(viewed_percentage)::DECIMAL(30, 11)::DECIMAL(12, 2) AS avg_completion_rate
FROM movies JOIN viewing_history USING (movie_id)
WHERE imdb_rating > 7
GROUP BY ALL
