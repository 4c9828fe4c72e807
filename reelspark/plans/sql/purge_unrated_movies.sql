SELECT table_name, row_id, movie_id, count(*) AS copies
FROM (
    SELECT 'movies' AS table_name, movie_id AS row_id, movie_id FROM movies
    UNION ALL SELECT 'viewing_history', view_id, movie_id FROM viewing_history
    UNION ALL SELECT 'user_reviews', review_id, movie_id FROM user_reviews
)
SEMI JOIN (FROM movies WHERE coalesce(imdb_rating, 0) = 0) USING (movie_id)
GROUP BY ALL
