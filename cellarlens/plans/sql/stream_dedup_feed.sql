-- One row per distinct feed event.
SELECT event_id, wine_id, user_id, rating, rated_at, received_at, channel
FROM rating_feed QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
