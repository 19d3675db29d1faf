-- Each movie's share of every vocabulary genre in its list (vocabulary: distinct non-empty elements, sorted).
WITH vocab AS (
  SELECT list_sort(list(DISTINCT g)) AS v
  FROM (SELECT unnest(string_split(genres, '|')) AS g FROM movies WHERE genres IS NOT NULL)
  WHERE g <> ''
),
lists AS (SELECT movie_id, string_split(genres, '|') AS gl FROM movies WHERE genres IS NOT NULL)
SELECT movie_id,
       list_transform(vocab.v, lambda x: len(list_filter(gl, lambda y: y = x))::DOUBLE / len(gl)) AS embedding
FROM lists, vocab
