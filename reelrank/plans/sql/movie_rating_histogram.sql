-- Star distribution per movie over ratings in scale.
SELECT movie_id,
       count(*) FILTER (WHERE rating = 1) AS stars_1,
       count(*) FILTER (WHERE rating = 2) AS stars_2,
       count(*) FILTER (WHERE rating = 3) AS stars_3,
       count(*) FILTER (WHERE rating = 4) AS stars_4,
       count(*) FILTER (WHERE rating = 5) AS stars_5,
       count(*) AS num_ratings,
       avg(rating) AS mean_rating
FROM ratings
WHERE rating BETWEEN 1 AND 5
GROUP BY movie_id
