-- New ids for uploaded wine lines without one.
WITH cleaned AS (
  SELECT file_name, line_no, line, string_split(file_name, '/')[-1] AS kind,
         CASE WHEN line_no = 1 AND starts_with(t0, chr(65279)) THEN substr(t0, 2) ELSE t0 END AS t
  FROM (SELECT *, CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS t0
        FROM upload_lines)
),
split AS (
  SELECT *, list_transform(string_split(replace(t, '\;', chr(1)), ';'),
                           lambda f: CASE WHEN f = '\N' THEN NULL ELSE replace(f, chr(1), ';') END) AS fields
  FROM cleaned
),
widths AS (SELECT file_name, max(len(fields)) AS width FROM split WHERE line_no = 1 GROUP BY file_name),
classified AS (
  SELECT s.*,
    CASE WHEN s.line_no = 1 OR s.t = '' THEN 'skipped'
         WHEN len(s.fields) <> w.width THEN 'rejected'
         WHEN NOT (CASE kind
      WHEN 'wines.csv' THEN (fields[1] IS NULL OR (regexp_full_match(fields[1], '[+-]?[0-9]+') AND TRY_CAST(fields[1] AS BIGINT) IS NOT NULL)) AND (fields[6] IS NULL OR (regexp_full_match(fields[6], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND TRY_CAST(fields[6] AS DOUBLE) IS NOT NULL)) AND (fields[8] IS NULL OR (regexp_full_match(fields[8], '[+-]?[0-9]+') AND TRY_CAST(fields[8] AS INTEGER) IS NOT NULL)) AND (fields[9] IS NULL OR (regexp_full_match(fields[9], '[+-]?[0-9]+') AND TRY_CAST(fields[9] AS INTEGER) IS NOT NULL)) AND (fields[11] IS NULL OR (regexp_full_match(fields[11], '[+-]?[0-9]+') AND TRY_CAST(fields[11] AS INTEGER) IS NOT NULL))
      WHEN 'users.csv' THEN (fields[1] IS NULL OR (regexp_full_match(fields[1], '[+-]?[0-9]+') AND TRY_CAST(fields[1] AS BIGINT) IS NOT NULL)) AND (fields[5] IS NULL OR (regexp_full_match(fields[5], '[+-]?[0-9]+') AND TRY_CAST(fields[5] AS INTEGER) IS NOT NULL))
      WHEN 'ratings.csv' THEN (fields[1] IS NULL OR (regexp_full_match(fields[1], '[+-]?[0-9]+') AND TRY_CAST(fields[1] AS BIGINT) IS NOT NULL)) AND (fields[2] IS NULL OR (regexp_full_match(fields[2], '[+-]?[0-9]+') AND TRY_CAST(fields[2] AS BIGINT) IS NOT NULL)) AND (fields[3] IS NULL OR (regexp_full_match(fields[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND TRY_CAST(fields[3] AS DOUBLE) IS NOT NULL))
      ELSE TRUE END) THEN 'rejected'
         ELSE 'loaded' END AS status,
    CASE WHEN s.line_no = 1 OR s.t = '' THEN NULL
         WHEN len(s.fields) <> w.width THEN 'field_count'
         WHEN NOT (CASE kind
      WHEN 'wines.csv' THEN (fields[1] IS NULL OR (regexp_full_match(fields[1], '[+-]?[0-9]+') AND TRY_CAST(fields[1] AS BIGINT) IS NOT NULL)) AND (fields[6] IS NULL OR (regexp_full_match(fields[6], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND TRY_CAST(fields[6] AS DOUBLE) IS NOT NULL)) AND (fields[8] IS NULL OR (regexp_full_match(fields[8], '[+-]?[0-9]+') AND TRY_CAST(fields[8] AS INTEGER) IS NOT NULL)) AND (fields[9] IS NULL OR (regexp_full_match(fields[9], '[+-]?[0-9]+') AND TRY_CAST(fields[9] AS INTEGER) IS NOT NULL)) AND (fields[11] IS NULL OR (regexp_full_match(fields[11], '[+-]?[0-9]+') AND TRY_CAST(fields[11] AS INTEGER) IS NOT NULL))
      WHEN 'users.csv' THEN (fields[1] IS NULL OR (regexp_full_match(fields[1], '[+-]?[0-9]+') AND TRY_CAST(fields[1] AS BIGINT) IS NOT NULL)) AND (fields[5] IS NULL OR (regexp_full_match(fields[5], '[+-]?[0-9]+') AND TRY_CAST(fields[5] AS INTEGER) IS NOT NULL))
      WHEN 'ratings.csv' THEN (fields[1] IS NULL OR (regexp_full_match(fields[1], '[+-]?[0-9]+') AND TRY_CAST(fields[1] AS BIGINT) IS NOT NULL)) AND (fields[2] IS NULL OR (regexp_full_match(fields[2], '[+-]?[0-9]+') AND TRY_CAST(fields[2] AS BIGINT) IS NOT NULL)) AND (fields[3] IS NULL OR (regexp_full_match(fields[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND TRY_CAST(fields[3] AS DOUBLE) IS NOT NULL))
      ELSE TRUE END) THEN 'bad_number' END AS reason
  FROM split s LEFT JOIN widths w USING (file_name)
),
wine_lines AS (
  SELECT file_name, line_no, TRY_CAST(fields[1] AS BIGINT) AS wine_id, fields[2] AS wine_name, fields[3] AS type, fields[4] AS country, fields[5] AS region, TRY_CAST(fields[6] AS DOUBLE) AS alcohol_content, fields[7] AS producer, TRY_CAST(fields[8] AS INTEGER) AS service, TRY_CAST(fields[9] AS INTEGER) AS volume, fields[10] AS grape, TRY_CAST(fields[11] AS INTEGER) AS harvest, fields[12] AS harmonization, fields[13] AS image
  FROM classified WHERE status = 'loaded' AND kind = 'wines.csv'
),
assigned AS (
  SELECT file_name, line_no,
         greatest(coalesce((SELECT max(wine_id) FROM wines), 0), coalesce((SELECT max(wine_id) FROM wine_lines), 0))
         + row_number() OVER (ORDER BY file_name, line_no) AS wine_id
  FROM wine_lines WHERE wine_id IS NULL
)
SELECT file_name, line_no, CAST(wine_id AS BIGINT) AS wine_id FROM assigned
