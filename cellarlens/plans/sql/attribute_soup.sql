-- Attribute text per wine in the letter-spaced and the whole-field form.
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
soups AS (
  SELECT wine_id, 'region_only' AS mode,
         array_to_string(string_split(type, ''), ' ') || ' ' || array_to_string(string_split(country, ''), ' ')
         || ' ' || region || ' ' || array_to_string(string_split(producer, ''), ' ')
         || ' ' || array_to_string(string_split(grape, ''), ' ')
         || ' ' || array_to_string(string_split(harmonization, ''), ' ') AS soup
  FROM fields
  UNION ALL
  SELECT wine_id, 'all_fields',
         type || ' ' || country || ' ' || region || ' ' || producer || ' ' || grape || ' ' || harmonization
  FROM fields
)
SELECT wine_id, mode, soup FROM soups
