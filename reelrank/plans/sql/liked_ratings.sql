-- Rating rows of 4 stars or more, unchanged.
SELECT user_id, movie_id, rating, rated_at, received_at
FROM ratings
WHERE rating >= 4
