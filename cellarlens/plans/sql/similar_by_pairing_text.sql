-- The ten wines whose pairing text is most like the first wine's by TF-IDF cosine.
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
vec AS (SELECT wine_id, term, weight AS w FROM weights),
norms AS (SELECT wine_id, sqrt(sum(w * w)) AS norm FROM vec GROUP BY wine_id),
seed AS (
  SELECT min(wine_id) AS seed_id FROM wines
  WHERE wine_name = (SELECT wine_name FROM wines WHERE wine_name IS NOT NULL ORDER BY wine_id LIMIT 1)
),
s AS (
  SELECT seed_id, (SELECT norm FROM norms WHERE wine_id = seed_id) AS seed_norm FROM seed WHERE seed_id IS NOT NULL
),
dots AS (
  SELECT b.wine_id, sum(a.w * b.w) AS dot
  FROM vec a JOIN vec b ON a.term = b.term
  WHERE a.wine_id = (SELECT seed_id FROM s)
  GROUP BY b.wine_id
),
cands AS (
  SELECT w.wine_id, w.wine_name, w.harmonization,
         coalesce(d.dot / (n.norm * s.seed_norm), 0.0) AS similarity
  FROM wines w
  CROSS JOIN s
  LEFT JOIN norms n ON n.wine_id = w.wine_id
  LEFT JOIN dots d ON d.wine_id = w.wine_id
  WHERE w.wine_id <> s.seed_id
),
ranked AS (
  SELECT *, CAST(row_number() OVER (ORDER BY round(similarity, 6) DESC, wine_id) AS INTEGER) AS rank FROM cands
)
SELECT wine_id, wine_name, harmonization, similarity, rank FROM ranked WHERE rank <= 10
