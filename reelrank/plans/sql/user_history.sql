-- Rating rows of the viewers named in at least one recommendation request.
SELECT user_id, movie_id, rating, rated_at, received_at
FROM ratings
WHERE user_id IN (SELECT user_id FROM rec_requests)
