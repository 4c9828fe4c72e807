SELECT movie_id, title, director, imdb_rating, quality_category, release_year
FROM movies
ASOF JOIN (
    VALUES (9, 'masterpiece'), (8, 'excellent'), (7, 'very good'), (6, 'good'), (5, 'average'),
           (0, 'below average')
) AS bands(lowest, quality_category) ON imdb_rating >= lowest
WHERE imdb_rating > 0
