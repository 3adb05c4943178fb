-- The ten wines rated most like each named wine, for every distinct name in the catalogue.
WITH pairs AS (
  SELECT wine_id, user_id, avg(rating) AS value
  FROM (SELECT DISTINCT wine_id, user_id, rating FROM wine_ratings WHERE rating IS NOT NULL)
  GROUP BY wine_id, user_id
),
vec AS (SELECT * FROM pairs WHERE wine_id IN (SELECT wine_id FROM wines)),
norms AS (SELECT wine_id, sqrt(sum(value * value)) AS norm FROM vec GROUP BY wine_id),
seeds AS (
  SELECT s.seed_name, s.seed_id, n.norm AS seed_norm
  FROM (SELECT wine_name AS seed_name, min(wine_id) AS seed_id FROM wines
        WHERE wine_name IS NOT NULL GROUP BY wine_name) s
  JOIN norms n ON n.wine_id = s.seed_id
),
dots AS (
  SELECT s.seed_id, b.wine_id, sum(a.value * b.value) AS dot
  FROM seeds s JOIN vec a ON a.wine_id = s.seed_id JOIN vec b ON a.user_id = b.user_id
  GROUP BY s.seed_id, b.wine_id
),
cands AS (
  SELECT s.seed_name, w.wine_id, w.wine_name,
         CASE WHEN n.wine_id IS NULL THEN NULL
              WHEN w.wine_id = s.seed_id THEN 0.0
              WHEN n.norm * s.seed_norm = 0 THEN 0.0
              ELSE coalesce(d.dot / (n.norm * s.seed_norm), 0.0) END AS similarity
  FROM seeds s
  CROSS JOIN wines w
  LEFT JOIN norms n ON n.wine_id = w.wine_id
  LEFT JOIN dots d ON d.seed_id = s.seed_id AND d.wine_id = w.wine_id
)
SELECT seed_name, wine_id, wine_name, similarity, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY seed_name ORDER BY round(similarity, 6) DESC NULLS LAST, wine_id)
                 AS INTEGER) AS rank
  FROM cands
) WHERE rank <= 10
