-- Twenty equal-width bins for each of the first five numerical loan features with a present value.
WITH lab AS (SELECT * FROM loan_applications WHERE loan_status IS NOT NULL),
cols AS (SELECT column_index::INT AS position, column_name FROM duckdb_columns() WHERE table_name = 'loan_applications'),
vals AS (
  SELECT * FROM (
    SELECT application_id::DOUBLE AS application_id, age::DOUBLE AS age,
           annual_income, loan_amount, term_months::DOUBLE AS term_months,
           credit_score::DOUBLE AS credit_score, employment_years, interest_rate, approval_score
    FROM lab) UNPIVOT (x FOR column_name IN (COLUMNS(*)))
), present AS (SELECT column_name, x FROM vals WHERE x IS NOT NULL AND NOT isnan(x)),
first5 AS (
  SELECT column_name FROM (SELECT DISTINCT column_name FROM present) JOIN cols USING (column_name)
  ORDER BY position LIMIT 5
), r AS (
  SELECT column_name,
         CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM present WHERE column_name IN (SELECT column_name FROM first5) GROUP BY column_name
), edges AS (
  SELECT column_name, range AS bin, lo + (range * (hi - lo)) / 20.0 AS lower,
         lo + ((range + 1) * (hi - lo)) / 20.0 AS upper
  FROM r, range(0, 20)
)
SELECT e.column_name, e.bin::INT AS bin, e.lower, e.upper,
       count(p.x)::BIGINT AS row_count
FROM edges e LEFT JOIN present p
  ON p.column_name = e.column_name AND p.x >= e.lower AND (p.x < e.upper OR e.bin = 19)
GROUP BY e.column_name, e.bin, e.lower, e.upper
