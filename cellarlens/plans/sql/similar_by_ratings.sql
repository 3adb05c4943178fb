-- The ten wines rated most like the catalogue's first wine (item-item cosine).
WITH pairs AS (
  SELECT wine_id, user_id, avg(rating) AS value
  FROM (SELECT DISTINCT wine_id, user_id, rating FROM wine_ratings WHERE rating IS NOT NULL)
  GROUP BY wine_id, user_id
),
vec AS (SELECT * FROM pairs WHERE wine_id IN (SELECT wine_id FROM wines)),
norms AS (SELECT wine_id, sqrt(sum(value * value)) AS norm FROM vec GROUP BY wine_id),
seed AS (
  SELECT min(wine_id) AS seed_id FROM wines
  WHERE wine_name = (SELECT wine_name FROM wines WHERE wine_name IS NOT NULL ORDER BY wine_id LIMIT 1)
),
rated_seed AS (
  SELECT s.seed_id, n.norm AS seed_norm FROM seed s JOIN norms n ON n.wine_id = s.seed_id
),
dots AS (
  SELECT b.wine_id, sum(a.value * b.value) AS dot
  FROM vec a JOIN vec b ON a.user_id = b.user_id
  WHERE a.wine_id = (SELECT seed_id FROM rated_seed)
  GROUP BY b.wine_id
),
cands AS (
  SELECT w.wine_id, w.wine_name,
         CASE WHEN n.wine_id IS NULL THEN NULL
              WHEN w.wine_id = s.seed_id THEN 0.0
              WHEN n.norm * s.seed_norm = 0 THEN 0.0
              ELSE coalesce(d.dot / (n.norm * s.seed_norm), 0.0) END AS similarity
  FROM wines w
  CROSS JOIN rated_seed s
  LEFT JOIN norms n ON n.wine_id = w.wine_id
  LEFT JOIN dots d ON d.wine_id = w.wine_id
),
ranked AS (
  SELECT wine_id, wine_name, similarity,
         CAST(row_number() OVER (ORDER BY round(similarity, 6) DESC NULLS LAST, wine_id) AS INTEGER) AS rank
  FROM cands
)
SELECT * FROM ranked WHERE rank <= 10
