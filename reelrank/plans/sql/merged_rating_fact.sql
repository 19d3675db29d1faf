-- Ratings joined to their viewer and movie.
SELECT r.user_id, r.movie_id, r.rating, r.rated_at, r.received_at,
       v.gender, v.age, v.occupation, v.zip_code,
       m.title, string_split(m.genres, '|') AS genres,
       CAST(nullif(regexp_extract(m.title, '\(([0-9]{4})\)', 1), '') AS INTEGER) AS year
FROM ratings r
JOIN viewers v ON r.user_id = v.user_id
JOIN movies m ON r.movie_id = m.movie_id
