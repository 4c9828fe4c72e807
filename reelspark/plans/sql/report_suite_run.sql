SELECT 'avg_release_year' AS report_name, 1::BIGINT AS row_count
UNION ALL
SELECT 'users_statistic', count(*) FROM users
UNION ALL
SELECT 'genre_analysis', count(DISTINCT nullif(genre, ''))
FROM (SELECT unnest(string_split(genres, ',')) AS genre FROM movies)
UNION ALL
SELECT 'schema_metadata', count(*)
FROM information_schema.columns
WHERE table_name IN ('users', 'movies', 'devices', 'payment_methods', 'viewing_history')
UNION ALL
SELECT 'director_avg_rating', count(*) FROM (SELECT DISTINCT director FROM movies)
UNION ALL
SELECT 'users_by_subscription', count(*) FROM users WHERE subscription_type = 'premium'
