-- Exact median of each numerical loan feature and the missing cells it fills.
WITH lab AS (SELECT * FROM loan_applications WHERE loan_status IS NOT NULL),
vals AS (
  SELECT * FROM (
    SELECT application_id::DOUBLE AS application_id, age::DOUBLE AS age,
           annual_income, loan_amount, term_months::DOUBLE AS term_months,
           credit_score::DOUBLE AS credit_score, employment_years, interest_rate, approval_score
    FROM lab) UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
), present AS (SELECT column_name, x FROM vals WHERE x IS NOT NULL AND NOT isnan(x)),
ranked AS (
  SELECT column_name, x, row_number() OVER (PARTITION BY column_name ORDER BY x) - 1 AS r,
         count(*) OVER (PARTITION BY column_name) AS m
  FROM present
), pos AS (SELECT DISTINCT column_name, 0.5 * (m - 1) AS pos FROM ranked),
picked AS (
  SELECT pos.column_name, pos.pos - floor(pos.pos) AS t,
         max(x) FILTER (WHERE r = floor(pos.pos)) AS v0, max(x) FILTER (WHERE r = ceil(pos.pos)) AS v1
  FROM pos JOIN ranked USING (column_name) GROUP BY pos.column_name, pos.pos
), med AS (
  SELECT column_name, CASE WHEN t >= 0.5 THEN v1 - (v1 - v0) * (1 - t) ELSE v0 + (v1 - v0) * t END AS median
  FROM picked
), gaps AS (
  SELECT column_name, count(*) FILTER (WHERE x IS NULL OR isnan(x)) AS filled FROM vals GROUP BY column_name
)
SELECT column_name, median, filled::BIGINT AS filled FROM gaps LEFT JOIN med USING (column_name)
