-- Number and mean of ratings per wine id, catalogued or not.
WITH pairs AS (
  SELECT wine_id, user_id, avg(rating) AS value
  FROM (SELECT DISTINCT wine_id, user_id, rating FROM wine_ratings WHERE rating IS NOT NULL)
  GROUP BY wine_id, user_id
)
SELECT wine_id, count(*) AS vote_count, avg(value) AS vote_average FROM pairs GROUP BY wine_id
