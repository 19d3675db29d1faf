-- The catalogue with genre lists and release years.
SELECT movie_id, title, string_split(genres, '|') AS genres,
       CAST(nullif(regexp_extract(title, '\(([0-9]{4})\)', 1), '') AS INTEGER) AS year
FROM movies
