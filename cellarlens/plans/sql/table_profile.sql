-- Row count, type and non-null count of every column of every table.
SELECT 'wines' AS table_name, 'wine_id' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(wine_id) AS non_null FROM wines
UNION ALL
SELECT 'wines' AS table_name, 'wine_name' AS column_name, 'string' AS data_type, count(*) AS rows, count(wine_name) AS non_null FROM wines
UNION ALL
SELECT 'wines' AS table_name, 'type' AS column_name, 'string' AS data_type, count(*) AS rows, count(type) AS non_null FROM wines
UNION ALL
SELECT 'wines' AS table_name, 'country' AS column_name, 'string' AS data_type, count(*) AS rows, count(country) AS non_null FROM wines
UNION ALL
SELECT 'wines' AS table_name, 'region' AS column_name, 'string' AS data_type, count(*) AS rows, count(region) AS non_null FROM wines
UNION ALL
SELECT 'wines' AS table_name, 'alcohol_content' AS column_name, 'double' AS data_type, count(*) AS rows, count(alcohol_content) AS non_null FROM wines
UNION ALL
SELECT 'wines' AS table_name, 'producer' AS column_name, 'string' AS data_type, count(*) AS rows, count(producer) AS non_null FROM wines
UNION ALL
SELECT 'wines' AS table_name, 'service' AS column_name, 'int' AS data_type, count(*) AS rows, count(service) AS non_null FROM wines
UNION ALL
SELECT 'wines' AS table_name, 'volume' AS column_name, 'int' AS data_type, count(*) AS rows, count(volume) AS non_null FROM wines
UNION ALL
SELECT 'wines' AS table_name, 'grape' AS column_name, 'string' AS data_type, count(*) AS rows, count(grape) AS non_null FROM wines
UNION ALL
SELECT 'wines' AS table_name, 'harvest' AS column_name, 'int' AS data_type, count(*) AS rows, count(harvest) AS non_null FROM wines
UNION ALL
SELECT 'wines' AS table_name, 'harmonization' AS column_name, 'string' AS data_type, count(*) AS rows, count(harmonization) AS non_null FROM wines
UNION ALL
SELECT 'wines' AS table_name, 'image' AS column_name, 'string' AS data_type, count(*) AS rows, count(image) AS non_null FROM wines
UNION ALL
SELECT 'wine_grape' AS table_name, 'wine_id' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(wine_id) AS non_null FROM wine_grape
UNION ALL
SELECT 'wine_grape' AS table_name, 'grape' AS column_name, 'string' AS data_type, count(*) AS rows, count(grape) AS non_null FROM wine_grape
UNION ALL
SELECT 'wine_harmonization' AS table_name, 'wine_id' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(wine_id) AS non_null FROM wine_harmonization
UNION ALL
SELECT 'wine_harmonization' AS table_name, 'harmonization' AS column_name, 'string' AS data_type, count(*) AS rows, count(harmonization) AS non_null FROM wine_harmonization
UNION ALL
SELECT 'wine_users' AS table_name, 'user_id' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(user_id) AS non_null FROM wine_users
UNION ALL
SELECT 'wine_users' AS table_name, 'user_name' AS column_name, 'string' AS data_type, count(*) AS rows, count(user_name) AS non_null FROM wine_users
UNION ALL
SELECT 'wine_users' AS table_name, 'gender' AS column_name, 'string' AS data_type, count(*) AS rows, count(gender) AS non_null FROM wine_users
UNION ALL
SELECT 'wine_users' AS table_name, 'profession' AS column_name, 'string' AS data_type, count(*) AS rows, count(profession) AS non_null FROM wine_users
UNION ALL
SELECT 'wine_users' AS table_name, 'age' AS column_name, 'int' AS data_type, count(*) AS rows, count(age) AS non_null FROM wine_users
UNION ALL
SELECT 'wine_ratings' AS table_name, 'wine_id' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(wine_id) AS non_null FROM wine_ratings
UNION ALL
SELECT 'wine_ratings' AS table_name, 'user_id' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(user_id) AS non_null FROM wine_ratings
UNION ALL
SELECT 'wine_ratings' AS table_name, 'rating' AS column_name, 'double' AS data_type, count(*) AS rows, count(rating) AS non_null FROM wine_ratings
UNION ALL
SELECT 'rating_feed' AS table_name, 'event_id' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(event_id) AS non_null FROM rating_feed
UNION ALL
SELECT 'rating_feed' AS table_name, 'wine_id' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(wine_id) AS non_null FROM rating_feed
UNION ALL
SELECT 'rating_feed' AS table_name, 'user_id' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(user_id) AS non_null FROM rating_feed
UNION ALL
SELECT 'rating_feed' AS table_name, 'rating' AS column_name, 'double' AS data_type, count(*) AS rows, count(rating) AS non_null FROM rating_feed
UNION ALL
SELECT 'rating_feed' AS table_name, 'rated_at' AS column_name, 'timestamp' AS data_type, count(*) AS rows, count(rated_at) AS non_null FROM rating_feed
UNION ALL
SELECT 'rating_feed' AS table_name, 'received_at' AS column_name, 'timestamp' AS data_type, count(*) AS rows, count(received_at) AS non_null FROM rating_feed
UNION ALL
SELECT 'rating_feed' AS table_name, 'channel' AS column_name, 'string' AS data_type, count(*) AS rows, count(channel) AS non_null FROM rating_feed
UNION ALL
SELECT 'upload_lines' AS table_name, 'file_name' AS column_name, 'string' AS data_type, count(*) AS rows, count(file_name) AS non_null FROM upload_lines
UNION ALL
SELECT 'upload_lines' AS table_name, 'line_no' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(line_no) AS non_null FROM upload_lines
UNION ALL
SELECT 'upload_lines' AS table_name, 'line' AS column_name, 'string' AS data_type, count(*) AS rows, count(line) AS non_null FROM upload_lines
