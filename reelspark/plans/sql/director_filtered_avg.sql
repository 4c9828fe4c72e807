SELECT director,
       count(imdb_rating) AS rated_count,
       coalesce(sum(imdb_rating), 0)::DECIMAL(20, 1) AS rating_sum,
       avg(imdb_rating) AS avg_rating
FROM movies
GROUP BY director
