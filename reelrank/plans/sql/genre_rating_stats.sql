-- Rating volume, mean and movies rated per genre element.
WITH g AS (
  SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies WHERE genres IS NOT NULL
)
SELECT g.genre, count(*) AS num_ratings, avg(r.rating) AS mean_rating, count(DISTINCT r.movie_id) AS num_movies
FROM ratings r JOIN g ON r.movie_id = g.movie_id
WHERE r.rating BETWEEN 1 AND 5
GROUP BY g.genre
