-- Rating rows with a viewer per movie id, every rating value counted.
SELECT movie_id, count(user_id) AS num_ratings
FROM ratings
GROUP BY movie_id
