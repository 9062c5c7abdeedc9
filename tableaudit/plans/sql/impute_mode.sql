-- Most frequent value (smallest text on ties) of each text-like loan column with gaps, after distinct rows.
WITH d AS (
  SELECT DISTINCT * REPLACE (
    CASE WHEN isnan(annual_income) THEN NULL ELSE annual_income END AS annual_income, CASE WHEN isnan(loan_amount) THEN NULL ELSE loan_amount END AS loan_amount,
    CASE WHEN isnan(employment_years) THEN NULL ELSE employment_years END AS employment_years, CASE WHEN isnan(interest_rate) THEN NULL ELSE interest_rate END AS interest_rate,
    CASE WHEN isnan(approval_score) THEN NULL ELSE approval_score END AS approval_score)
  FROM loan_applications
), cats AS (
  SELECT * FROM (
    SELECT received_at::VARCHAR AS received_at, submitted_at::VARCHAR AS submitted_at, branch_code, applicant_ref,
           gender, race, marital_status, home_ownership, purpose, loan_status, notes,
           CASE WHEN (SELECT count(*) - count(self_employed) FROM d) > 0 THEN self_employed::VARCHAR END AS self_employed
    FROM d) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
), counts AS (
  SELECT column_name, v, count(*) AS c FROM cats WHERE v IS NOT NULL GROUP BY ALL
), best AS (
  SELECT column_name, arg_min(v, (-c, v)) AS fill_value FROM counts GROUP BY column_name
), gaps AS (SELECT column_name, count(*) FILTER (WHERE v IS NULL) AS filled FROM cats GROUP BY column_name)
SELECT column_name, fill_value, filled::BIGINT AS filled FROM gaps JOIN best USING (column_name) WHERE filled > 0
