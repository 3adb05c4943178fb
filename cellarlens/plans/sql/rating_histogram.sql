-- Counts of ratings in 25 equal-width bins over [min, max].
WITH v AS (SELECT rating AS x FROM wine_ratings WHERE rating IS NOT NULL),
b AS (
  SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM v
),
counted AS (
  SELECT least(CAST(floor((x - lo) / ((hi - lo) / 25)) AS INTEGER) + 1, 25) AS bin, count(*) AS n
  FROM v, b GROUP BY 1
)
SELECT CAST(r.bin AS INTEGER) AS bin, b.lo + (r.bin - 1) * ((b.hi - b.lo) / 25) AS bin_low,
       b.lo + r.bin * ((b.hi - b.lo) / 25) AS bin_high, coalesce(c.n, 0) AS count
FROM b, range(1, 26) r(bin)
LEFT JOIN counted c ON c.bin = r.bin
WHERE b.lo IS NOT NULL
