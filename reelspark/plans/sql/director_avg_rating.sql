SELECT director,
       coalesce((SELECT avg(imdb_rating) FROM movies WHERE director = d.director), 0) AS avg_rating
FROM (SELECT DISTINCT director FROM movies) AS d
