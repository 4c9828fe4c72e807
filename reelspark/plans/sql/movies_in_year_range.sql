SELECT row_number() OVER (ORDER BY release_year DESC, imdb_rating DESC, movie_id) AS list_position,
       movie_id, title, director, release_year, genres, imdb_rating
FROM movies
WHERE release_year BETWEEN 2010 AND 2020 AND imdb_rating >= 7
