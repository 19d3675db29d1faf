-- Greedy genre-diversifying re-rank of each cohort's ten best-rated movies (n = 5, weight 0.3).
WITH RECURSIVE v AS (
  SELECT user_id, upper(regexp_replace(gender, '^\s+|\s+$', '', 'g')) AS gender, age, occupation FROM viewers
),
valid AS (
  SELECT * FROM v
  WHERE user_id IS NOT NULL AND gender IN ('M', 'F') AND age IN (1, 18, 25, 35, 45, 50, 56)
    AND occupation BETWEEN 0 AND 20
),
means AS (
  SELECT valid.gender, valid.age, r.movie_id, avg(r.rating) AS avg_rating, count(*) AS num_ratings
  FROM ratings r JOIN valid ON r.user_id = valid.user_id
  WHERE r.rating BETWEEN 1 AND 5 AND r.movie_id IN (SELECT movie_id FROM movies)
  GROUP BY valid.gender, valid.age, r.movie_id
),
cand AS (
  SELECT x.gender, x.age, x.pos, x.movie_id, x.avg_rating, string_split(m.genres, '|') AS genres
  FROM (
    SELECT *, row_number() OVER (PARTITION BY gender, age
                                 ORDER BY avg_rating DESC, num_ratings DESC, movie_id) AS pos
    FROM means
  ) x JOIN movies m ON x.movie_id = m.movie_id
  WHERE x.pos <= 10
),
picks(gender, age, step, picked) AS (
  SELECT gender, age, 1, [pos] FROM cand WHERE pos = 1
  UNION ALL
  SELECT gender, age, step, picked FROM (
    SELECT p.gender, p.age, p.step + 1 AS step, list_append(p.picked, c.pos) AS picked,
           row_number() OVER (PARTITION BY p.gender, p.age ORDER BY
             round(CAST(0.7 AS DOUBLE) * c.avg_rating + CAST(0.3 AS DOUBLE) * (
               CASE WHEN c.genres IS NULL OR len(c.genres) = 0 THEN 1.0
                    ELSE (SELECT min(1.0 - len(list_distinct(list_intersect(c.genres, s.genres)))::DOUBLE / len(c.genres))
                          FROM cand s
                          WHERE s.gender = p.gender AND s.age = p.age AND list_contains(p.picked, s.pos))
               END), 10) DESC, c.pos) AS rn
    FROM picks p JOIN cand c ON c.gender = p.gender AND c.age = p.age AND NOT list_contains(p.picked, c.pos)
    WHERE p.step < 5
  ) WHERE rn = 1
),
final AS (
  SELECT gender, age, picked FROM (
    SELECT *, row_number() OVER (PARTITION BY gender, age ORDER BY step DESC) AS rn FROM picks
  ) WHERE rn = 1
)
SELECT f.gender, f.age, CAST(k.i AS INTEGER) AS rank, c.movie_id, c.avg_rating
FROM final f, unnest(f.picked) WITH ORDINALITY AS k(pos, i)
JOIN cand c ON c.gender = f.gender AND c.age = f.age AND c.pos = k.pos
