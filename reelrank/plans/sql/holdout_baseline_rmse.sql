-- Hold-out RMSE of the training mean over test rows whose viewer and movie occur in training.
WITH s AS (
  SELECT user_id, movie_id, rating,
         CASE WHEN CAST('0x' || substr(md5('42:' || CAST(user_id AS VARCHAR) || ':' || CAST(movie_id AS VARCHAR)), 1, 8)
                        AS UBIGINT) % 100 < 80 THEN 'train' ELSE 'test' END AS split
  FROM ratings
  WHERE rating BETWEEN 1 AND 5
),
train AS (SELECT * FROM s WHERE split = 'train'),
test AS (SELECT * FROM s WHERE split = 'test'),
m AS (SELECT count(*) AS n_train, avg(rating) AS train_mean FROM train),
scored AS (
  SELECT t.rating FROM test t
  WHERE t.user_id IN (SELECT user_id FROM train) AND t.movie_id IN (SELECT movie_id FROM train)
)
SELECT m.n_train, (SELECT count(*) FROM test) AS n_test, count(scored.rating) AS n_scored, m.train_mean,
       sqrt(avg(power(scored.rating - m.train_mean, 2))) AS rmse
FROM m LEFT JOIN scored ON TRUE
GROUP BY m.n_train, m.train_mean
