WITH tagged AS (
    SELECT movie_id, title, lower(trim(unnest(string_split(genres, ',')), ' ')) AS genre FROM movies
),
counted AS (
    SELECT date_trunc('month', start_time)::DATE AS month_start, genre, movie_id, title,
           count(DISTINCT view_id) AS view_count
    FROM viewing_history JOIN tagged USING (movie_id)
    WHERE start_time IS NOT NULL AND genre <> ''
    GROUP BY ALL
)
SELECT month_start, genre, (row_number() OVER chart)::INT AS chart_rank, movie_id, title, view_count
FROM counted
WINDOW chart AS (PARTITION BY month_start, genre ORDER BY view_count DESC, movie_id)
QUALIFY chart_rank <= 3
