WITH watched AS (
    SELECT movie_id, count(*) AS views, avg(viewed_percentage) AS completion
    FROM viewing_history
    GROUP BY movie_id
)
SELECT genre,
       count(*) AS movie_count,
       avg(imdb_rating)::DECIMAL(30, 11)::DECIMAL(4, 2) AS avg_imdb_rating,
       avg(completion)::DECIMAL(30, 11)::DECIMAL(12, 2) AS avg_completion_rate,
       coalesce(sum(views), 0)::BIGINT AS total_views
FROM (SELECT *, unnest(string_split(genres, ',')) AS genre FROM movies)
LEFT JOIN watched USING (movie_id)
WHERE genre <> ''
GROUP BY genre
