-- Key values held by more than one row.
SELECT 'wines' AS table_name, 'wine_id' AS key_columns, CAST(wine_id AS VARCHAR) AS key_value, count(*) AS rows
FROM wines WHERE wine_id IS NOT NULL GROUP BY wine_id HAVING count(*) > 1
UNION ALL
SELECT 'wines', 'wine_name', wine_name, count(*)
FROM wines WHERE wine_name IS NOT NULL GROUP BY wine_name HAVING count(*) > 1
UNION ALL
SELECT 'wine_users', 'user_id', CAST(user_id AS VARCHAR), count(*)
FROM wine_users WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
UNION ALL
SELECT 'wine_ratings', 'wine_id,user_id', CAST(wine_id AS VARCHAR) || '|' || CAST(user_id AS VARCHAR), count(*)
FROM wine_ratings WHERE wine_id IS NOT NULL AND user_id IS NOT NULL
GROUP BY wine_id, user_id HAVING count(*) > 1
