-- Rows violating each declared not-null and maximum-length check.
SELECT 'wines' AS table_name, 'wine_id' AS column_name, 'not_null' AS check_name, CAST(NULL AS INTEGER) AS max_chars, count(*) FILTER (WHERE wine_id IS NULL) AS bad_rows FROM wines
UNION ALL
SELECT 'wines' AS table_name, 'wine_name' AS column_name, 'not_null' AS check_name, CAST(NULL AS INTEGER) AS max_chars, count(*) FILTER (WHERE wine_name IS NULL) AS bad_rows FROM wines
UNION ALL
SELECT 'wines' AS table_name, 'type' AS column_name, 'not_null' AS check_name, CAST(NULL AS INTEGER) AS max_chars, count(*) FILTER (WHERE type IS NULL) AS bad_rows FROM wines
UNION ALL
SELECT 'wines' AS table_name, 'country' AS column_name, 'not_null' AS check_name, CAST(NULL AS INTEGER) AS max_chars, count(*) FILTER (WHERE country IS NULL) AS bad_rows FROM wines
UNION ALL
SELECT 'wines' AS table_name, 'region' AS column_name, 'not_null' AS check_name, CAST(NULL AS INTEGER) AS max_chars, count(*) FILTER (WHERE region IS NULL) AS bad_rows FROM wines
UNION ALL
SELECT 'wines' AS table_name, 'service' AS column_name, 'not_null' AS check_name, CAST(NULL AS INTEGER) AS max_chars, count(*) FILTER (WHERE service IS NULL) AS bad_rows FROM wines
UNION ALL
SELECT 'wines' AS table_name, 'volume' AS column_name, 'not_null' AS check_name, CAST(NULL AS INTEGER) AS max_chars, count(*) FILTER (WHERE volume IS NULL) AS bad_rows FROM wines
UNION ALL
SELECT 'wine_users' AS table_name, 'user_id' AS column_name, 'not_null' AS check_name, CAST(NULL AS INTEGER) AS max_chars, count(*) FILTER (WHERE user_id IS NULL) AS bad_rows FROM wine_users
UNION ALL
SELECT 'wine_users' AS table_name, 'user_name' AS column_name, 'not_null' AS check_name, CAST(NULL AS INTEGER) AS max_chars, count(*) FILTER (WHERE user_name IS NULL) AS bad_rows FROM wine_users
UNION ALL
SELECT 'wine_ratings' AS table_name, 'wine_id' AS column_name, 'not_null' AS check_name, CAST(NULL AS INTEGER) AS max_chars, count(*) FILTER (WHERE wine_id IS NULL) AS bad_rows FROM wine_ratings
UNION ALL
SELECT 'wine_ratings' AS table_name, 'user_id' AS column_name, 'not_null' AS check_name, CAST(NULL AS INTEGER) AS max_chars, count(*) FILTER (WHERE user_id IS NULL) AS bad_rows FROM wine_ratings
UNION ALL
SELECT 'wine_ratings' AS table_name, 'rating' AS column_name, 'not_null' AS check_name, CAST(NULL AS INTEGER) AS max_chars, count(*) FILTER (WHERE rating IS NULL) AS bad_rows FROM wine_ratings
UNION ALL
SELECT 'wines', 'region', 'max_length', 45, count(*) FILTER (WHERE length(region) > 45) FROM wines
UNION ALL
SELECT 'wines', 'wine_name', 'max_length', 255, count(*) FILTER (WHERE length(wine_name) > 255) FROM wines
UNION ALL
SELECT 'wines', 'type', 'max_length', 255, count(*) FILTER (WHERE length(type) > 255) FROM wines
UNION ALL
SELECT 'wines', 'country', 'max_length', 255, count(*) FILTER (WHERE length(country) > 255) FROM wines
UNION ALL
SELECT 'wines', 'producer', 'max_length', 255, count(*) FILTER (WHERE length(producer) > 255) FROM wines
UNION ALL
SELECT 'wines', 'grape', 'max_length', 255, count(*) FILTER (WHERE length(grape) > 255) FROM wines
UNION ALL
SELECT 'wine_users', 'user_name', 'max_length', 255, count(*) FILTER (WHERE length(user_name) > 255) FROM wine_users
UNION ALL
SELECT 'wine_users', 'gender', 'max_length', 255, count(*) FILTER (WHERE length(gender) > 255) FROM wine_users
UNION ALL
SELECT 'wine_users', 'profession', 'max_length', 255, count(*) FILTER (WHERE length(profession) > 255) FROM wine_users
