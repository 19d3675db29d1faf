-- Ratings whose viewer or movie is missing, with flags.
SELECT r.user_id, r.movie_id, r.rating, r.rated_at, r.received_at,
       r.user_id NOT IN (SELECT user_id FROM viewers WHERE user_id IS NOT NULL) AS unknown_user,
       r.movie_id NOT IN (SELECT movie_id FROM movies WHERE movie_id IS NOT NULL) AS unknown_movie
FROM ratings r
WHERE r.user_id NOT IN (SELECT user_id FROM viewers WHERE user_id IS NOT NULL)
   OR r.movie_id NOT IN (SELECT movie_id FROM movies WHERE movie_id IS NOT NULL)
