-- The ten wines sharing the most normalized attribute tokens with the first wine.
WITH grapes AS (
  SELECT wine_id, string_agg(grape, ', ' ORDER BY grape) AS grape
  FROM wine_grape WHERE grape IS NOT NULL GROUP BY wine_id
),
pairings AS (
  SELECT wine_id, string_agg(harmonization, ', ' ORDER BY harmonization) AS harmonization
  FROM wine_harmonization WHERE harmonization IS NOT NULL GROUP BY wine_id
),
fields AS (
  SELECT w.wine_id,
         lower(replace(coalesce(w.type, ''), ' ', '')) AS type,
         lower(replace(coalesce(w.country, ''), ' ', '')) AS country,
         lower(replace(coalesce(w.region, ''), ' ', '')) AS region,
         lower(replace(coalesce(w.producer, ''), ' ', '')) AS producer,
         lower(replace(coalesce(g.grape, ''), ' ', '')) AS grape,
         lower(replace(coalesce(h.harmonization, ''), ' ', '')) AS harmonization
  FROM wines w LEFT JOIN grapes g USING (wine_id) LEFT JOIN pairings h USING (wine_id)
),
toks AS (
  SELECT wine_id,
         unnest(list_filter(regexp_extract_all(lower(type || ' ' || country || ' ' || region || ' ' || producer
                                                     || ' ' || grape || ' ' || harmonization), '[\p{L}\p{N}_]{2,}'),
                            lambda t: t NOT IN ('portuguese', 'english'))) AS term
  FROM fields
),
vec AS (SELECT wine_id, term, CAST(count(*) AS DOUBLE) AS w FROM toks GROUP BY wine_id, term),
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
SELECT wine_id, wine_name, similarity, rank FROM ranked WHERE rank <= 10
