-- One mean rating per (wine, user) and how many rows were averaged.
SELECT wine_id, user_id, avg(rating) AS rating, count(*) AS rows
FROM wine_ratings WHERE rating IS NOT NULL
GROUP BY wine_id, user_id
