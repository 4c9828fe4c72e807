WITH counted AS (
    SELECT movie_id, rating,
           EXISTS (
               FROM viewing_history v
               WHERE v.user_id = r.user_id AND v.movie_id = r.movie_id
                 AND v.start_time <= r.created_at
           ) AS verified
    FROM user_reviews r
    WHERE user_id IS NOT NULL AND rating BETWEEN 1 AND 10
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY review_id) = 1
)
SELECT movie_id, title,
       count(*) AS review_count,
       avg(rating) AS avg_review_rating,
       (avg(rating) - imdb_rating)::DECIMAL(30, 11)::DECIMAL(4, 2) AS rating_gap,
       count(*) FILTER (verified) AS verified_count,
       avg(rating) FILTER (verified) AS avg_verified_rating
FROM counted JOIN movies USING (movie_id)
GROUP BY movie_id, title, imdb_rating
