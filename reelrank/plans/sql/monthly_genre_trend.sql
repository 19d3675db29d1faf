-- Monthly volume and mean per genre element.
WITH g AS (
  SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies WHERE genres IS NOT NULL
)
SELECT CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(r.rated_at / 86400) AS INTEGER)) AS DATE) AS month,
       g.genre, count(*) AS num_ratings, avg(r.rating) AS mean_rating
FROM ratings r JOIN g ON r.movie_id = g.movie_id
WHERE r.rating BETWEEN 1 AND 5 AND r.rated_at >= 946684800 AND r.rated_at < 1893456000
GROUP BY 1, 2
