-- Rating cosine of every ordered pair of distinct wines sharing a rater.
WITH pairs AS (
  SELECT wine_id, user_id, avg(rating) AS value
  FROM (SELECT DISTINCT wine_id, user_id, rating FROM wine_ratings WHERE rating IS NOT NULL)
  GROUP BY wine_id, user_id
),
norms AS (SELECT wine_id, sqrt(sum(value * value)) AS norm FROM pairs GROUP BY wine_id),
dots AS (
  SELECT a.wine_id AS wine_a, b.wine_id AS wine_b, sum(a.value * b.value) AS dot, count(*) AS shared_users
  FROM pairs a JOIN pairs b ON a.user_id = b.user_id AND a.wine_id <> b.wine_id
  GROUP BY 1, 2
)
SELECT d.wine_a, d.wine_b,
       CASE WHEN na.norm * nb.norm = 0 THEN 0.0 ELSE d.dot / (na.norm * nb.norm) END AS similarity,
       d.shared_users
FROM dots d JOIN norms na ON na.wine_id = d.wine_a JOIN norms nb ON nb.wine_id = d.wine_b
