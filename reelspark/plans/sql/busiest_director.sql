SELECT director, count(*) AS movie_count, min(movie_id) AS first_movie_id
FROM movies
WHERE director IS NOT NULL
GROUP BY director
ORDER BY movie_count DESC, director
LIMIT 1
