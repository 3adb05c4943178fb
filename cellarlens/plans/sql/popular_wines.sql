-- The ten qualified wines with the best vote-weighted score.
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
  SELECT wine_id, count(*) AS vote_count, avg(value) AS vote_average FROM known GROUP BY wine_id
),
prior AS (
  SELECT avg(vote_average) AS c, quantile_cont(vote_count, 0.75) AS m, count(*) AS rated_wines FROM stats
),
scored AS (
  SELECT s.wine_id, s.vote_count, s.vote_average,
         s.vote_count / (s.vote_count + p.m) * s.vote_average + p.m / (s.vote_count + p.m) * p.c AS score
  FROM stats s, prior p
  WHERE s.vote_count >= p.m
)
SELECT r.wine_id, w.wine_name, r.vote_count, r.vote_average, r.score, r.rank
FROM (SELECT *, CAST(row_number() OVER (ORDER BY round(score, 6) DESC, wine_id) AS INTEGER) AS rank
      FROM scored) r
JOIN wines w USING (wine_id)
WHERE r.rank <= 10
