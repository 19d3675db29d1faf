-- Genre sets contained in at least 5% of the baskets of popular movies (more than 50 ratings).
WITH RECURSIVE tx AS (
  SELECT m.movie_id, list_distinct(list_filter(string_split(m.genres, '|'), lambda g: g <> '')) AS items
  FROM movies m JOIN (SELECT movie_id FROM ratings GROUP BY movie_id HAVING count(*) > 50) p
    ON m.movie_id = p.movie_id
  WHERE m.genres IS NOT NULL
),
elems AS (SELECT DISTINCT movie_id, unnest(items) AS g FROM tx),
sets(movie_id, items, last) AS (
  SELECT movie_id, [g], g FROM elems
  UNION ALL
  SELECT s.movie_id, list_append(s.items, e.g), e.g
  FROM sets s JOIN elems e ON e.movie_id = s.movie_id AND e.g > s.last
)
SELECT items, count(*) AS freq
FROM sets
GROUP BY items
HAVING count(*) >= ceil(0.05 * (SELECT count(*) FROM tx))
