WITH watched AS (
    SELECT movie_id, title, director, count(*) AS views, avg(viewed_percentage) AS completion
    FROM movies JOIN viewing_history USING (movie_id)
    GROUP BY ALL
)
(SELECT 'by view count' AS criteria, movie_id, title, director
 FROM watched ORDER BY views DESC, movie_id LIMIT 1)
UNION ALL
(SELECT 'by completion rate', movie_id, title, director
 FROM watched WHERE views >= 5 AND completion IS NOT NULL
 ORDER BY completion DESC, movie_id LIMIT 1)
