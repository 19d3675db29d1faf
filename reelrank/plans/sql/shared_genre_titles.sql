-- Catalogue movies sharing a genre element with each new title, shared elements in the movie's order.
WITH movie_genres AS (
  SELECT movie_id, g.genre, g.pos
  FROM movies, unnest(string_split(genres, '|')) WITH ORDINALITY AS g(genre, pos)
  WHERE genres IS NOT NULL
),
first_pos AS (SELECT movie_id, genre, min(pos) AS pos FROM movie_genres GROUP BY movie_id, genre),
title_genres AS (
  SELECT DISTINCT request_id, unnest(string_split(genres, '|')) AS genre FROM new_titles
)
SELECT t.request_id, f.movie_id, list(f.genre ORDER BY f.pos) AS common_genres
FROM first_pos f JOIN title_genres t ON f.genre = t.genre
GROUP BY t.request_id, f.movie_id
