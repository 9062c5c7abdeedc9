-- Exact median fill of each numeric loan column with gaps, after distinct rows are kept.
WITH d AS (
  SELECT DISTINCT * REPLACE (
    CASE WHEN isnan(annual_income) THEN NULL ELSE annual_income END AS annual_income, CASE WHEN isnan(loan_amount) THEN NULL ELSE loan_amount END AS loan_amount,
    CASE WHEN isnan(employment_years) THEN NULL ELSE employment_years END AS employment_years, CASE WHEN isnan(interest_rate) THEN NULL ELSE interest_rate END AS interest_rate,
    CASE WHEN isnan(approval_score) THEN NULL ELSE approval_score END AS approval_score)
  FROM loan_applications
), vals AS (
  SELECT * FROM (
    SELECT application_id::DOUBLE AS application_id, age::DOUBLE AS age, annual_income, loan_amount,
           term_months::DOUBLE AS term_months, credit_score::DOUBLE AS credit_score, employment_years,
           interest_rate, approval_score
    FROM d) UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
), ranked AS (
  SELECT column_name, x, row_number() OVER (PARTITION BY column_name ORDER BY x) - 1 AS r,
         count(*) OVER (PARTITION BY column_name) AS m
  FROM vals WHERE x IS NOT NULL
), pos AS (SELECT DISTINCT column_name, 0.5 * (m - 1) AS pos FROM ranked),
picked AS (
  SELECT pos.column_name, pos.pos - floor(pos.pos) AS t,
         max(x) FILTER (WHERE r = floor(pos.pos)) AS v0, max(x) FILTER (WHERE r = ceil(pos.pos)) AS v1
  FROM pos JOIN ranked USING (column_name) GROUP BY pos.column_name, pos.pos
), med AS (
  SELECT column_name, CASE WHEN t >= 0.5 THEN v1 - (v1 - v0) * (1 - t) ELSE v0 + (v1 - v0) * t END AS fill_value
  FROM picked
), gaps AS (SELECT column_name, count(*) FILTER (WHERE x IS NULL) AS filled FROM vals GROUP BY column_name)
SELECT column_name, fill_value, filled::BIGINT AS filled FROM gaps JOIN med USING (column_name) WHERE filled > 0
