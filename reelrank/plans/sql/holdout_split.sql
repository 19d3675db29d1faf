-- Every rating row labelled by the md5 bucket of seed, viewer and movie.
SELECT user_id, movie_id, rating, rated_at, received_at,
       CASE WHEN CAST('0x' || substr(md5('42:' || CAST(user_id AS VARCHAR) || ':' || CAST(movie_id AS VARCHAR)), 1, 8)
                      AS UBIGINT) % 100 < 80 THEN 'train' ELSE 'test' END AS split
FROM ratings
