-- The weighted ranking computed within each wine type.
WITH pairs AS (
  SELECT wine_id, user_id, avg(rating) AS value
  FROM (SELECT DISTINCT wine_id, user_id, rating FROM wine_ratings WHERE rating IS NOT NULL)
  GROUP BY wine_id, user_id
),
known AS (
  SELECT * FROM pairs
  WHERE wine_id IN (SELECT wine_id FROM wines) AND user_id IN (SELECT user_id FROM wine_users)
),
stats AS (
  SELECT k.wine_id, w.type, count(*) AS vote_count, avg(k.value) AS vote_average
  FROM known k JOIN wines w USING (wine_id)
  GROUP BY k.wine_id, w.type
),
prior AS (
  SELECT type, avg(vote_average) AS c, quantile_cont(vote_count, 0.75) AS m FROM stats GROUP BY type
),
scored AS (
  SELECT s.type, s.wine_id, s.vote_count, s.vote_average,
         s.vote_count / (s.vote_count + p.m) * s.vote_average + p.m / (s.vote_count + p.m) * p.c AS score
  FROM stats s JOIN prior p ON s.type IS NOT DISTINCT FROM p.type
  WHERE s.vote_count >= p.m
)
SELECT r.type, r.wine_id, w.wine_name, r.vote_count, r.vote_average, r.score, r.rank
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY type ORDER BY round(score, 6) DESC, wine_id) AS INTEGER) AS rank
      FROM scored) r
JOIN wines w USING (wine_id)
WHERE r.rank <= 10
