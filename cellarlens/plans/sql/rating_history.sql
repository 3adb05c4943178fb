-- Every opinion in the feed with the time span in which it was current.
WITH moments AS (
  SELECT wine_id, user_id, rated_at, max(event_id) AS event_id, arg_max([rating], event_id)[1] AS rating
  FROM rating_feed WHERE rated_at IS NOT NULL
  GROUP BY wine_id, user_id, rated_at
),
spans AS (
  SELECT *, lead(rated_at) OVER (PARTITION BY wine_id, user_id ORDER BY rated_at) AS valid_to FROM moments
)
SELECT event_id, wine_id, user_id, rating, rated_at AS valid_from, valid_to FROM spans WHERE rating IS NOT NULL
