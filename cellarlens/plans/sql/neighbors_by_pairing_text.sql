-- Top ten TF-IDF pairing-text neighbours of every wine.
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
),
unit AS (SELECT wine_id, term AS f, weight AS w FROM weights),
sims AS (
  SELECT a.wine_id AS seed_id, b.wine_id, sum(a.w * b.w) AS similarity
  FROM unit a JOIN unit b ON a.f = b.f AND a.wine_id <> b.wine_id
  GROUP BY a.wine_id, b.wine_id
)
SELECT seed_id, wine_id, similarity, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY seed_id ORDER BY round(similarity, 6) DESC, wine_id) AS INTEGER) AS rank
  FROM sims WHERE round(similarity, 6) > 0
) WHERE rank <= 10
