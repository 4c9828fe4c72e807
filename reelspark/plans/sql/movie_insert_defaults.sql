FROM movies
UNION ALL
SELECT coalesce(max(movie_id), 0) + 1, 'the tin ferry of zanvel', 'ildo quorlane', 2021,
       'adventure, drama', 131, 8.7, TIMESTAMP '2025-02-28'
FROM movies
