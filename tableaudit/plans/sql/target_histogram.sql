-- Twenty equal-width bins of the salary label; edges lo + i*(hi-lo)/20, last bin closed.
WITH v AS (SELECT salary AS x FROM career_profiles WHERE salary IS NOT NULL AND NOT isnan(salary)),
r AS (
  SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM v
), bins AS (SELECT range AS bin FROM range(0, 20)),
edges AS (SELECT bin, lo + (bin * (hi - lo)) / 20.0 AS lower, lo + ((bin + 1) * (hi - lo)) / 20.0 AS upper FROM bins, r)
SELECT bin::INT AS bin, lower, upper,
       (SELECT count(*) FROM v WHERE x >= lower AND (x < upper OR (bin = 19 AND x >= lower)))::BIGINT AS row_count
FROM edges
