-- One row per wine with its sorted grape and pairing lists from the child tables.
WITH grapes AS (
  SELECT wine_id, string_agg(grape, ', ' ORDER BY grape) AS grape
  FROM wine_grape WHERE grape IS NOT NULL GROUP BY wine_id
),
pairings AS (
  SELECT wine_id, string_agg(harmonization, ', ' ORDER BY harmonization) AS harmonization
  FROM wine_harmonization WHERE harmonization IS NOT NULL GROUP BY wine_id
),
catalog AS (
  SELECT w.wine_id, w.wine_name, w.type, w.country, w.region, w.alcohol_content, w.producer,
         w.service, w.volume, g.grape, w.harvest, h.harmonization
  FROM wines w LEFT JOIN grapes g USING (wine_id) LEFT JOIN pairings h USING (wine_id)
)
SELECT * FROM catalog
