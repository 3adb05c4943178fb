-- Wines whose inline list differs from their child rows as a multiset.
WITH g AS (
  SELECT wine_id, list_sort(list(grape)) AS child FROM wine_grape WHERE grape IS NOT NULL GROUP BY wine_id
),
h AS (
  SELECT wine_id, list_sort(list(harmonization)) AS child
  FROM wine_harmonization WHERE harmonization IS NOT NULL GROUP BY wine_id
),
cmp AS (
  SELECT w.wine_id, 'grape' AS field, w.grape AS column_value,
         CASE WHEN w.grape IS NULL THEN []::VARCHAR[] ELSE list_sort(string_split(w.grape, ', ')) END AS col_list,
         coalesce(g.child, []::VARCHAR[]) AS child_list
  FROM wines w LEFT JOIN g USING (wine_id)
  UNION ALL
  SELECT w.wine_id, 'harmonization', w.harmonization,
         CASE WHEN w.harmonization IS NULL THEN []::VARCHAR[]
              ELSE list_sort(string_split(w.harmonization, ', ')) END,
         coalesce(h.child, []::VARCHAR[])
  FROM wines w LEFT JOIN h USING (wine_id)
)
SELECT wine_id, field, column_value,
       CASE WHEN len(child_list) > 0 THEN array_to_string(child_list, ', ') END AS child_value
FROM cmp WHERE col_list <> child_list
