WITH RECURSIVE first_movie AS (
    FROM movies
    WHERE director IS NOT NULL
    ORDER BY count(*) OVER (PARTITION BY director) DESC, director, movie_id
    LIMIT 1
),
walks AS (
    SELECT movie_id, title, director, 0 AS level, title AS path FROM first_movie
    UNION ALL
    SELECT stop.movie_id, stop.title, director, level + 1, path || ' -> ' || stop.title
    FROM walks JOIN movies stop USING (director)
    WHERE level < 3 AND stop.movie_id <> walks.movie_id
      AND NOT list_contains(string_split(path, ' -> '), stop.title)
)
FROM walks
