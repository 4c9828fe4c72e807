SELECT search_text, movie_id, title, director, imdb_rating, release_year
FROM (SELECT unnest(['quorlane', 'vexmoor', 'nobody']) AS search_text, * FROM movies) AS candidate
WHERE NOT EXISTS (
    FROM movies peer
    WHERE contains(peer.director, search_text)
      AND (candidate.imdb_rating > peer.imdb_rating) IS NOT TRUE
)
