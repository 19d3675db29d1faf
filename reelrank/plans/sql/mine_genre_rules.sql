-- Rules S - {c} => {c} among frequent genre sets of popular movies with confidence at least 0.8.
WITH RECURSIVE tx AS (
  SELECT m.movie_id, list_distinct(list_filter(string_split(m.genres, '|'), lambda g: g <> '')) AS items
  FROM movies m JOIN (SELECT movie_id FROM ratings GROUP BY movie_id HAVING count(*) > 50) p
    ON m.movie_id = p.movie_id
  WHERE m.genres IS NOT NULL
),
n AS (SELECT count(*) AS n FROM tx),
elems AS (SELECT DISTINCT movie_id, unnest(items) AS g FROM tx),
sets(movie_id, items, last) AS (
  SELECT movie_id, [g], g FROM elems
  UNION ALL
  SELECT s.movie_id, list_append(s.items, e.g), e.g
  FROM sets s JOIN elems e ON e.movie_id = s.movie_id AND e.g > s.last
),
freq AS (
  SELECT items, count(*) AS freq FROM sets GROUP BY items
  HAVING count(*) >= ceil(0.05 * (SELECT n FROM n))
),
rules AS (
  SELECT list_filter(f.items, lambda x: x <> c) AS antecedent, [c] AS consequent, f.freq
  FROM freq f, unnest(f.items) AS u(c)
  WHERE len(f.items) >= 2
)
SELECT r.antecedent, r.consequent,
       r.freq::DOUBLE / a.freq AS confidence,
       (r.freq::DOUBLE / a.freq) / (cf.freq::DOUBLE / n.n) AS lift,
       r.freq::DOUBLE / n.n AS support
FROM rules r
JOIN freq a ON a.items = r.antecedent
JOIN freq cf ON cf.items = r.consequent
CROSS JOIN n
WHERE r.freq::DOUBLE / a.freq >= 0.8
