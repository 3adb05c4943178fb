-- The wine named like the catalogue's first wine, lowest id first.
WITH wanted AS (SELECT wine_name FROM wines WHERE wine_name IS NOT NULL ORDER BY wine_id LIMIT 1)
SELECT * FROM wines
WHERE wine_id = (SELECT min(wine_id) FROM wines WHERE wine_name = (SELECT wine_name FROM wanted))
