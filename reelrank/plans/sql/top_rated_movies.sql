-- The ten best-rated catalogued movies with more than 50 ratings in scale.
WITH s AS (
  SELECT r.movie_id, m.title, avg(r.rating) AS mean_rating, count(*) AS num_ratings
  FROM ratings r JOIN movies m ON r.movie_id = m.movie_id
  WHERE r.rating BETWEEN 1 AND 5
  GROUP BY r.movie_id, m.title
  HAVING count(*) > 50
)
SELECT CAST(row_number() OVER (ORDER BY mean_rating DESC, num_ratings DESC, movie_id) AS INTEGER) AS rank,
       movie_id, title, mean_rating, num_ratings
FROM s
QUALIFY rank <= 10
