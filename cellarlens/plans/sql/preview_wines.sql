-- The five wines with the smallest ids.
SELECT * FROM wines ORDER BY wine_id LIMIT 5
