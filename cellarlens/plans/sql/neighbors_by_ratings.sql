-- Top ten rating neighbours of every rated catalogue wine.
WITH pairs AS (
  SELECT wine_id, user_id, avg(rating) AS value
  FROM (SELECT DISTINCT wine_id, user_id, rating FROM wine_ratings WHERE rating IS NOT NULL)
  GROUP BY wine_id, user_id
),
vec AS (SELECT wine_id, user_id AS f, value AS w FROM pairs WHERE wine_id IN (SELECT wine_id FROM wines)),
unit AS (
  SELECT v.wine_id, v.f, CASE WHEN n.norm = 0 THEN 0.0 ELSE v.w / n.norm END AS w
  FROM vec v JOIN (SELECT wine_id, sqrt(sum(w * w)) AS norm FROM vec GROUP BY wine_id) n USING (wine_id)
),
sims AS (
  SELECT a.wine_id AS seed_id, b.wine_id, sum(a.w * b.w) AS similarity
  FROM unit a JOIN unit b ON a.f = b.f AND a.wine_id <> b.wine_id
  GROUP BY a.wine_id, b.wine_id
)
SELECT seed_id, wine_id, similarity, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY seed_id ORDER BY round(similarity, 6) DESC, wine_id) AS INTEGER) AS rank
  FROM sims WHERE round(similarity, 6) > 0
) WHERE rank <= 10
