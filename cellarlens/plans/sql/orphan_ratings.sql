-- Ratings whose wine or user does not exist.
SELECT r.wine_id, r.user_id, r.rating,
       CASE WHEN w.wine_id IS NULL AND u.user_id IS NULL THEN 'both'
            WHEN w.wine_id IS NULL THEN 'wine' ELSE 'user' END AS missing
FROM wine_ratings r
LEFT JOIN (SELECT DISTINCT wine_id FROM wines) w ON w.wine_id = r.wine_id
LEFT JOIN (SELECT DISTINCT user_id FROM wine_users) u ON u.user_id = r.user_id
WHERE w.wine_id IS NULL OR u.user_id IS NULL
