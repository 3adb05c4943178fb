-- Per wine: current raters and mean rating from the feed's latest opinions.
WITH events AS (
  SELECT * FROM rating_feed QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
),
opinions AS (
  SELECT wine_id, user_id, rating FROM (
    SELECT *, row_number() OVER (PARTITION BY wine_id, user_id ORDER BY rated_at DESC, event_id DESC) AS r
    FROM events WHERE rated_at IS NOT NULL
  ) WHERE r = 1
)
SELECT wine_id, count(*) AS raters, avg(rating) AS mean_rating
FROM opinions WHERE rating IS NOT NULL GROUP BY wine_id
