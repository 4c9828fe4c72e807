WITH checked AS (
    SELECT *,
           CASE WHEN user_id IS NULL OR movie_id IS NULL OR rating IS NULL THEN 'missing_value'
                WHEN rating NOT BETWEEN 1 AND 10 THEN 'bad_rating'
                WHEN user_id NOT IN (SELECT user_id FROM users) THEN 'unknown_user'
                WHEN movie_id NOT IN (SELECT movie_id FROM movies) THEN 'unknown_movie' END AS fault
    FROM user_reviews
)
SELECT review_id, user_id, movie_id, rating,
       coalesce(fault, if(row_number() OVER pair = 1, 'loaded', 'duplicate')) AS status
FROM checked
WINDOW pair AS (PARTITION BY user_id, movie_id, fault ORDER BY review_id)
