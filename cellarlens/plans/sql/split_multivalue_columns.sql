-- The inline grape and pairing lists as one row per element.
WITH fields AS (
  SELECT wine_id, 'grape' AS field, grape AS v FROM wines
  UNION ALL
  SELECT wine_id, 'harmonization', harmonization FROM wines
),
parts AS (
  SELECT wine_id, field, string_split(v, ', ') AS items FROM fields WHERE v IS NOT NULL AND v <> ''
)
SELECT wine_id, field, CAST(generate_subscripts(items, 1) AS INTEGER) AS position, unnest(items) AS value
FROM parts
