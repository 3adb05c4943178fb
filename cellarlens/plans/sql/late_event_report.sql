-- Feed events without an event time or arriving more than a day late.
WITH events AS (
  SELECT * FROM rating_feed QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
)
SELECT event_id, wine_id, user_id, rated_at, received_at,
       CASE WHEN rated_at IS NULL THEN 'no_event_time' ELSE 'late' END AS reason,
       CASE WHEN rated_at IS NOT NULL THEN (epoch_us(received_at) - epoch_us(rated_at)) / 1e6 END AS delay_seconds
FROM events
WHERE rated_at IS NULL OR epoch_us(received_at) - epoch_us(rated_at) > 86400000000
