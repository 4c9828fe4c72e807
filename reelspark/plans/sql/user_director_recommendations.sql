WITH seen AS (
    SELECT DISTINCT user_id, movie_id, director
    FROM viewing_history JOIN users USING (user_id) JOIN movies USING (movie_id)
)
SELECT user_id, (row_number() OVER picks)::INT AS pick_rank, movie_id, title, director, affinity
FROM (SELECT user_id, director, count(*) AS affinity FROM seen GROUP BY ALL)
JOIN movies USING (director)
ANTI JOIN seen USING (user_id, movie_id)
WINDOW picks AS (PARTITION BY user_id ORDER BY affinity DESC, imdb_rating DESC NULLS LAST, movie_id)
QUALIFY pick_rank <= 3
