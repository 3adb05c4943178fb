-- The rating table after the whole feed: latest opinion per pair, withdrawals removed.
WITH pairs AS (
  SELECT wine_id, user_id, avg(rating) AS value
  FROM (SELECT DISTINCT wine_id, user_id, rating FROM wine_ratings WHERE rating IS NOT NULL)
  GROUP BY wine_id, user_id
),
events AS (
  SELECT * FROM rating_feed QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
),
opinions AS (
  SELECT wine_id, user_id, rating FROM (
    SELECT *, row_number() OVER (PARTITION BY wine_id, user_id ORDER BY rated_at DESC, event_id DESC) AS r
    FROM events WHERE rated_at IS NOT NULL
  ) WHERE r = 1
),
merged AS (
  SELECT p.wine_id, p.user_id, p.value AS rating FROM pairs p
  WHERE NOT EXISTS (SELECT 1 FROM opinions o WHERE o.wine_id = p.wine_id AND o.user_id = p.user_id)
  UNION ALL
  SELECT wine_id, user_id, rating FROM opinions WHERE rating IS NOT NULL
)
SELECT wine_id, user_id, rating FROM merged
