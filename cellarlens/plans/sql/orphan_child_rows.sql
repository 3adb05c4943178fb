-- Grape and pairing rows of wines that do not exist.
SELECT 'wine_grape' AS table_name, wine_id, grape AS value
FROM wine_grape WHERE wine_id NOT IN (SELECT wine_id FROM wines)
UNION ALL
SELECT 'wine_harmonization', wine_id, harmonization
FROM wine_harmonization WHERE wine_id NOT IN (SELECT wine_id FROM wines)
