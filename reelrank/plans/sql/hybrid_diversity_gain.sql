-- Per request, mean pairwise genre overlap (Jaccard of distinct genres) of the plain top five
-- by hybrid score and of the five diversified picks, and how many plain picks were replaced.
WITH RECURSIVE vocab AS (
  SELECT list_sort(list(DISTINCT g)) AS v
  FROM (SELECT unnest(string_split(genres, '|')) AS g FROM movies WHERE genres IS NOT NULL)
  WHERE g <> ''
),
lists AS (SELECT movie_id, title, string_split(genres, '|') AS gl FROM movies WHERE genres IS NOT NULL),
emb AS (
  SELECT movie_id, title, gl,
         list_transform(vocab.v, lambda x: len(list_filter(gl, lambda y: y = x))::DOUBLE / len(gl)) AS embedding
  FROM lists, vocab
),
elements AS (
  SELECT r.user_id, t.i, avg(t.x) AS a
  FROM ratings r JOIN emb e ON r.movie_id = e.movie_id, unnest(e.embedding) WITH ORDINALITY AS t(x, i)
  WHERE r.user_id IN (SELECT user_id FROM rec_requests)
  GROUP BY r.user_id, t.i
),
profiles AS (SELECT user_id, list(a ORDER BY i) AS p FROM elements GROUP BY user_id),
shared AS (
  SELECT e.movie_id, e.title, e.gl, e.embedding, s.cf_rating
  FROM emb e JOIN (
    SELECT movie_id, avg(rating) AS cf_rating FROM ratings WHERE rating BETWEEN 1 AND 5
    GROUP BY movie_id HAVING count(*) > 50
  ) s ON e.movie_id = s.movie_id
  ORDER BY s.cf_rating DESC, e.movie_id
  LIMIT 50
),
scored AS (
  SELECT q.request_id, q.user_id, c.movie_id, c.title, c.gl, c.cf_rating, sim,
         CAST(0.7 AS DOUBLE) * c.cf_rating + CAST(0.3 AS DOUBLE) * sim AS hybrid_score
  FROM rec_requests q
  JOIN profiles pr ON pr.user_id = q.user_id
  CROSS JOIN shared c,
  LATERAL (SELECT
    CASE WHEN sqrt(list_sum(list_transform(pr.p, lambda x: x * x))) = 0
           OR sqrt(list_sum(list_transform(c.embedding, lambda x: x * x))) = 0 THEN 0.0
         ELSE list_sum(list_transform(range(len(pr.p)), lambda k: pr.p[k + 1] * c.embedding[k + 1]))
              / (sqrt(list_sum(list_transform(pr.p, lambda x: x * x)))
                 * sqrt(list_sum(list_transform(c.embedding, lambda x: x * x))))
    END AS sim)
),
cand AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY round(hybrid_score, 10) DESC, movie_id) AS pos
    FROM scored
  ) WHERE pos <= 10
),
picks(request_id, step, picked) AS (
  SELECT request_id, 1, [pos] FROM cand WHERE pos = 1
  UNION ALL
  SELECT request_id, step, picked FROM (
    SELECT p.request_id, p.step + 1 AS step, list_append(p.picked, c.pos) AS picked,
           row_number() OVER (PARTITION BY p.request_id ORDER BY
             round(CAST(0.7 AS DOUBLE) * c.hybrid_score + CAST(0.3 AS DOUBLE) * (
               CASE WHEN c.gl IS NULL OR len(c.gl) = 0 THEN 1.0
                    ELSE (SELECT min(1.0 - len(list_distinct(list_intersect(c.gl, s.gl)))::DOUBLE / len(c.gl))
                          FROM cand s
                          WHERE s.request_id = p.request_id AND list_contains(p.picked, s.pos))
               END), 10) DESC, c.pos) AS rn
    FROM picks p JOIN cand c ON c.request_id = p.request_id AND NOT list_contains(p.picked, c.pos)
    WHERE p.step < 5
  ) WHERE rn = 1
),
final AS (
  SELECT request_id, picked FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY step DESC) AS rn FROM picks
  ) WHERE rn = 1
),
requests AS (SELECT DISTINCT request_id, user_id FROM cand),
plain AS (SELECT request_id, pos AS i, movie_id, gl FROM cand WHERE pos <= 5),
diverse AS (
  SELECT f.request_id, k.i, c.movie_id, c.gl
  FROM final f, unnest(f.picked) WITH ORDINALITY AS k(pos, i)
  JOIN cand c ON c.request_id = f.request_id AND c.pos = k.pos
),
jac AS (
  SELECT 'plain' AS kind, a.request_id,
         CASE WHEN len(list_distinct(list_concat(coalesce(a.gl, []), coalesce(b.gl, [])))) = 0 THEN 0.0
              ELSE len(list_distinct(list_intersect(coalesce(a.gl, []), coalesce(b.gl, []))))::DOUBLE
                   / len(list_distinct(list_concat(coalesce(a.gl, []), coalesce(b.gl, [])))) END AS v
  FROM plain a JOIN plain b ON a.request_id = b.request_id AND a.i < b.i
  UNION ALL
  SELECT 'diverse' AS kind, a.request_id,
         CASE WHEN len(list_distinct(list_concat(coalesce(a.gl, []), coalesce(b.gl, [])))) = 0 THEN 0.0
              ELSE len(list_distinct(list_intersect(coalesce(a.gl, []), coalesce(b.gl, []))))::DOUBLE
                   / len(list_distinct(list_concat(coalesce(a.gl, []), coalesce(b.gl, [])))) END AS v
  FROM diverse a JOIN diverse b ON a.request_id = b.request_id AND a.i < b.i
),
means AS (
  SELECT request_id,
         avg(v) FILTER (WHERE kind = 'plain') AS plain_overlap,
         avg(v) FILTER (WHERE kind = 'diverse') AS diversified_overlap
  FROM jac GROUP BY request_id
),
replaced AS (
  SELECT p.request_id, count(*) FILTER (WHERE d.movie_id IS NULL) AS replaced
  FROM plain p LEFT JOIN diverse d ON d.request_id = p.request_id AND d.movie_id = p.movie_id
  GROUP BY p.request_id
)
SELECT r.request_id, r.user_id, m.plain_overlap, m.diversified_overlap, CAST(x.replaced AS INTEGER) AS replaced
FROM requests r
LEFT JOIN means m ON m.request_id = r.request_id
LEFT JOIN replaced x ON x.request_id = r.request_id
