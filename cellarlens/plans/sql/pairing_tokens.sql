-- Pairing-text tokens per wine in text order.
WITH toks AS (
  SELECT wine_id,
         list_filter(regexp_extract_all(lower(coalesce(harmonization, '')), '[\p{L}\p{N}_]{2,}'),
                     lambda t: t NOT IN ('portuguese', 'inglish')) AS tokens
  FROM wines
),
counts AS (
  SELECT wine_id, term, count(*) AS count
  FROM (SELECT wine_id, unnest(tokens) AS term FROM toks)
  GROUP BY wine_id, term
),
idf AS (
  SELECT term, count(*) AS df,
         ln((1.0 + (SELECT count(*) FROM wines)) / (1.0 + count(*))) + 1.0 AS idf
  FROM counts GROUP BY term
),
raw AS (
  SELECT c.wine_id, c.term, c.count * i.idf AS w FROM counts c JOIN idf i USING (term)
),
weights AS (
  SELECT wine_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY wine_id)) AS weight FROM raw
)
SELECT wine_id, CAST(generate_subscripts(tokens, 1) AS INTEGER) AS position, unnest(tokens) AS token
FROM toks WHERE len(tokens) > 0
