-- Number and mean of ratings per wine name.
WITH pairs AS (
  SELECT wine_id, user_id, avg(rating) AS value
  FROM (SELECT DISTINCT wine_id, user_id, rating FROM wine_ratings WHERE rating IS NOT NULL)
  GROUP BY wine_id, user_id
)
SELECT w.wine_name, count(*) AS vote_count, avg(p.value) AS vote_average
FROM pairs p JOIN wines w USING (wine_id)
WHERE w.wine_name IS NOT NULL
GROUP BY w.wine_name
