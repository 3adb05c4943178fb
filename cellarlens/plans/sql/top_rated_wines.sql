-- The ten wine names with the best plain average among names with three or more ratings.
WITH pairs AS (
  SELECT wine_id, user_id, avg(rating) AS value
  FROM (SELECT DISTINCT wine_id, user_id, rating FROM wine_ratings WHERE rating IS NOT NULL)
  GROUP BY wine_id, user_id
),
named AS (
  SELECT w.wine_name, p.value FROM pairs p JOIN wines w USING (wine_id) WHERE w.wine_name IS NOT NULL
),
stats AS (
  SELECT wine_name, count(*) AS vote_count, avg(value) AS vote_average FROM named GROUP BY wine_name
)
SELECT * FROM (
  SELECT wine_name, vote_count, vote_average,
         CAST(row_number() OVER (ORDER BY round(vote_average, 6) DESC, wine_name) AS INTEGER) AS rank
  FROM stats WHERE vote_count >= 3
) WHERE rank <= 10
