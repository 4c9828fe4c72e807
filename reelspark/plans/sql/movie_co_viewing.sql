WITH audience AS (
    SELECT movie_id, user_id, count(*) OVER (PARTITION BY movie_id) AS size
    FROM (SELECT DISTINCT movie_id, user_id FROM viewing_history JOIN movies USING (movie_id))
    WHERE user_id IS NOT NULL
),
overlap AS (
    SELECT a.movie_id, b.movie_id AS similar_movie_id, count(*) AS shared_viewers,
           count(*) / (a.size + b.size - count(*)) AS similarity
    FROM audience a JOIN audience b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.size, b.size
    HAVING count(*) >= 3
)
SELECT movie_id, (row_number() OVER partners)::INT AS similar_rank, similar_movie_id,
       shared_viewers, similarity
FROM overlap
WINDOW partners AS (PARTITION BY movie_id ORDER BY similarity DESC, similar_movie_id)
QUALIFY similar_rank <= 5
