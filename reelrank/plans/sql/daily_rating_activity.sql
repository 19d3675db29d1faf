-- Daily volume, distinct viewers and movies and mean rating, by UTC day of rating.
SELECT DATE '1970-01-01' + CAST(floor(rated_at / 86400) AS INTEGER) AS day,
       count(*) AS num_ratings,
       count(DISTINCT user_id) AS num_viewers,
       count(DISTINCT movie_id) AS num_movies,
       avg(rating) AS mean_rating
FROM ratings
WHERE rating BETWEEN 1 AND 5 AND rated_at >= 946684800 AND rated_at < 1893456000
GROUP BY 1
