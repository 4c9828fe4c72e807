SELECT avg(release_year)::DECIMAL(30, 10)::DECIMAL(12, 2) AS avg_release_year FROM movies
