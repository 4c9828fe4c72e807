WITH judged AS (
    SELECT MAP {
        'review_id:unique': row_number() OVER (PARTITION BY review_id) > 1,
        'user_id:not_null': user_id IS NULL,
        'user_id:foreign_key': user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users),
        'movie_id:not_null': movie_id IS NULL,
        'movie_id:foreign_key':
            movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM movies),
        'rating:not_null': rating IS NULL,
        'rating:check': rating NOT BETWEEN 1 AND 10,
        'user_id, movie_id:unique': user_id IS NOT NULL AND movie_id IS NOT NULL
            AND row_number() OVER (PARTITION BY user_id, movie_id) > 1
    } AS broken
    FROM user_reviews
)
SELECT 'user_reviews' AS table_name,
       split_part(rule.key, ':', 1) AS column_name,
       split_part(rule.key, ':', 2) AS rule_kind,
       count(*) FILTER (rule.value) AS violations
FROM (SELECT unnest(map_entries(broken)) AS rule FROM judged)
GROUP BY ALL
