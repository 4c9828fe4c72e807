WITH overall AS (SELECT sum(imdb_rating) AS total, count(imdb_rating) AS rated FROM movies)
SELECT director,
       count(*) AS total_movies,
       avg(imdb_rating) AS avg_director_rating,
       avg(duration_minutes) AS avg_duration
FROM movies
GROUP BY director
HAVING total_movies >= 2
   AND sum(imdb_rating) * (SELECT rated FROM overall)
       > count(imdb_rating) * (SELECT total FROM overall)
