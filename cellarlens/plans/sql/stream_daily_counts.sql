-- Daily per-wine counts of events that arrived within a day of happening.
WITH events AS (
  SELECT * FROM rating_feed QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
),
timely AS (
  SELECT *, DATE '1970-01-01' + CAST(floor(epoch_us(rated_at) / 86400000000) AS INTEGER) AS day
  FROM events
  WHERE rated_at IS NOT NULL AND epoch_us(received_at) - epoch_us(rated_at) <= 86400000000
)
SELECT wine_id, day, count(*) AS events, count(rating) AS ratings, avg(rating) AS mean_rating,
       count(*) FILTER (WHERE rating IS NULL) AS withdrawals
FROM timely GROUP BY wine_id, day
