-- New titles numbered after the highest catalogue id, in request order.
SELECT request_id,
       (SELECT coalesce(max(movie_id), 0) FROM movies) + row_number() OVER (ORDER BY request_id) AS movie_id,
       title,
       string_split(genres, '|') AS genres
FROM new_titles
