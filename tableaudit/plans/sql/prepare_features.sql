-- Labelled loan rows as model input: median-filled numbers, codes of categorical features with at
-- most 50 values (missing as 'nan'), the boolean as it is, and the label code.
WITH lab AS (SELECT row_number() OVER () AS rid, * FROM loan_applications WHERE loan_status IS NOT NULL),
nums AS (
  SELECT * FROM (
    SELECT rid, application_id::DOUBLE AS application_id, age::DOUBLE AS age, annual_income, loan_amount,
           term_months::DOUBLE AS term_months, credit_score::DOUBLE AS credit_score, employment_years,
           interest_rate, approval_score
    FROM lab) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (rid))))
), nums_p AS (SELECT rid, column_name, CASE WHEN isnan(v) THEN NULL ELSE v END AS v FROM nums),
ranked AS (
  SELECT column_name, v, row_number() OVER (PARTITION BY column_name ORDER BY v) - 1 AS r,
         count(*) OVER (PARTITION BY column_name) AS m
  FROM nums_p WHERE v IS NOT NULL
), pos AS (SELECT DISTINCT column_name, 0.5 * (m - 1) AS pos FROM ranked),
picked AS (
  SELECT pos.column_name, pos.pos - floor(pos.pos) AS t,
         max(v) FILTER (WHERE r = floor(pos.pos)) AS v0, max(v) FILTER (WHERE r = ceil(pos.pos)) AS v1
  FROM pos JOIN ranked USING (column_name) GROUP BY pos.column_name, pos.pos
), med AS (
  SELECT column_name, CASE WHEN t >= 0.5 THEN v1 - (v1 - v0) * (1 - t) ELSE v0 + (v1 - v0) * t END AS med FROM picked
), filled AS (
  SELECT rid, column_name, coalesce(v, med) AS x FROM nums_p LEFT JOIN med USING (column_name)
), num_wide AS (
  SELECT rid, max(x) FILTER (WHERE column_name = 'application_id') AS application_id, max(x) FILTER (WHERE column_name = 'age') AS age, max(x) FILTER (WHERE column_name = 'annual_income') AS annual_income, max(x) FILTER (WHERE column_name = 'loan_amount') AS loan_amount, max(x) FILTER (WHERE column_name = 'term_months') AS term_months, max(x) FILTER (WHERE column_name = 'credit_score') AS credit_score, max(x) FILTER (WHERE column_name = 'employment_years') AS employment_years, max(x) FILTER (WHERE column_name = 'interest_rate') AS interest_rate, max(x) FILTER (WHERE column_name = 'approval_score') AS approval_score
  FROM filled GROUP BY rid
), cats AS (
  SELECT * FROM (SELECT rid, gender, race, marital_status, home_ownership, purpose FROM lab)
  UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (rid))))
), coded AS (
  SELECT rid, column_name, (dense_rank() OVER (PARTITION BY column_name ORDER BY coalesce(v, 'nan')) - 1)::INT AS code
  FROM cats
), cat_wide AS (
  SELECT rid, max(code) FILTER (WHERE column_name = 'gender') AS gender, max(code) FILTER (WHERE column_name = 'race') AS race, max(code) FILTER (WHERE column_name = 'marital_status') AS marital_status, max(code) FILTER (WHERE column_name = 'home_ownership') AS home_ownership, max(code) FILTER (WHERE column_name = 'purpose') AS purpose
  FROM coded GROUP BY rid
), y AS (SELECT rid, self_employed, (dense_rank() OVER (ORDER BY loan_status) - 1)::INT AS label FROM lab)
SELECT n.application_id, c.gender, n.age, c.race, c.marital_status, n.annual_income, n.loan_amount, n.term_months,
       n.credit_score, n.employment_years, c.home_ownership, c.purpose, y.self_employed, n.interest_rate,
       n.approval_score, y.label
FROM y JOIN num_wide n USING (rid) JOIN cat_wide c USING (rid)
