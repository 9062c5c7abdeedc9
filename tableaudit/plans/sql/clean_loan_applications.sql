-- The loan table after cleaning: distinct rows (NaN as null), numeric gaps filled with exact
-- medians, text gaps with the most frequent value (smallest on ties), numeric values clipped to the
-- IQR fences unless the IQR is 0. Columns never changed keep their type.
WITH d AS (
  SELECT DISTINCT * REPLACE (
    CASE WHEN isnan(annual_income) THEN NULL ELSE annual_income END AS annual_income,
    CASE WHEN isnan(loan_amount) THEN NULL ELSE loan_amount END AS loan_amount,
    CASE WHEN isnan(employment_years) THEN NULL ELSE employment_years END AS employment_years,
    CASE WHEN isnan(interest_rate) THEN NULL ELSE interest_rate END AS interest_rate,
    CASE WHEN isnan(approval_score) THEN NULL ELSE approval_score END AS approval_score)
  FROM loan_applications
), v AS (SELECT row_number() OVER () AS rid, * FROM d),
num AS (
  SELECT * FROM (SELECT rid, application_id::DOUBLE AS application_id, age::DOUBLE AS age, annual_income, loan_amount, term_months::DOUBLE AS term_months, credit_score::DOUBLE AS credit_score, employment_years, interest_rate, approval_score FROM v)
  UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (rid))))
), r1 AS (
  SELECT column_name, x, row_number() OVER (PARTITION BY column_name ORDER BY x) - 1 AS r,
         count(*) OVER (PARTITION BY column_name) AS m
  FROM num WHERE x IS NOT NULL
), p1 AS (SELECT DISTINCT column_name, 0.5 * (m - 1) AS pos FROM r1),
k1 AS (
  SELECT p1.column_name, p1.pos - floor(p1.pos) AS t,
         max(x) FILTER (WHERE r = floor(p1.pos)) AS v0, max(x) FILTER (WHERE r = ceil(p1.pos)) AS v1
  FROM p1 JOIN r1 USING (column_name) GROUP BY p1.column_name, p1.pos
), med AS (
  SELECT column_name, CASE WHEN t >= 0.5 THEN v1 - (v1 - v0) * (1 - t) ELSE v0 + (v1 - v0) * t END AS med FROM k1
), filled AS (
  SELECT rid, column_name, coalesce(x, med) AS x FROM num LEFT JOIN med USING (column_name)
), r2 AS (
  SELECT column_name, x, row_number() OVER (PARTITION BY column_name ORDER BY x) - 1 AS r,
         count(*) OVER (PARTITION BY column_name) AS m
  FROM filled WHERE x IS NOT NULL
), probs AS (SELECT * FROM (VALUES (0.25), (0.75)) p(p)),
p2 AS (SELECT DISTINCT column_name, p, p * (m - 1) AS pos FROM r2, probs),
k2 AS (
  SELECT p2.column_name, p2.p, p2.pos - floor(p2.pos) AS t,
         max(x) FILTER (WHERE r = floor(p2.pos)) AS v0, max(x) FILTER (WHERE r = ceil(p2.pos)) AS v1
  FROM p2 JOIN r2 USING (column_name) GROUP BY p2.column_name, p2.p, p2.pos
), qs AS (
  SELECT column_name,
         max(CASE WHEN t >= 0.5 THEN v1 - (v1 - v0) * (1 - t) ELSE v0 + (v1 - v0) * t END) FILTER (WHERE p = 0.25) AS q1,
         max(CASE WHEN t >= 0.5 THEN v1 - (v1 - v0) * (1 - t) ELSE v0 + (v1 - v0) * t END) FILTER (WHERE p = 0.75) AS q3
  FROM k2 GROUP BY column_name
), f AS (
  SELECT column_name, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM qs WHERE q3 <> q1
), clipped AS (
  SELECT rid, column_name,
         CASE WHEN f.lower IS NOT NULL AND x < f.lower THEN f.lower
              WHEN f.upper IS NOT NULL AND x > f.upper THEN f.upper ELSE x END AS x
  FROM filled LEFT JOIN f USING (column_name)
), nw AS (
  SELECT rid, max(x) FILTER (WHERE column_name = 'application_id') AS application_id, max(x) FILTER (WHERE column_name = 'age') AS age, max(x) FILTER (WHERE column_name = 'annual_income') AS annual_income, max(x) FILTER (WHERE column_name = 'loan_amount') AS loan_amount, max(x) FILTER (WHERE column_name = 'term_months') AS term_months, max(x) FILTER (WHERE column_name = 'credit_score') AS credit_score, max(x) FILTER (WHERE column_name = 'employment_years') AS employment_years, max(x) FILTER (WHERE column_name = 'interest_rate') AS interest_rate, max(x) FILTER (WHERE column_name = 'approval_score') AS approval_score
  FROM clipped GROUP BY rid
), cats AS (
  SELECT * FROM (SELECT rid, branch_code, applicant_ref, gender, race, marital_status, home_ownership, purpose, loan_status, notes FROM v)
  UNPIVOT INCLUDE NULLS (t FOR column_name IN (COLUMNS(* EXCLUDE (rid))))
), counts AS (SELECT column_name, t, count(*) AS c FROM cats WHERE t IS NOT NULL GROUP BY ALL),
mode AS (SELECT column_name, arg_min(t, (-c, t)) AS mode FROM counts GROUP BY column_name),
cf AS (SELECT rid, column_name, coalesce(t, mode) AS t FROM cats LEFT JOIN mode USING (column_name)),
cw AS (
  SELECT rid, max(t) FILTER (WHERE column_name = 'branch_code') AS branch_code, max(t) FILTER (WHERE column_name = 'applicant_ref') AS applicant_ref, max(t) FILTER (WHERE column_name = 'gender') AS gender, max(t) FILTER (WHERE column_name = 'race') AS race, max(t) FILTER (WHERE column_name = 'marital_status') AS marital_status, max(t) FILTER (WHERE column_name = 'home_ownership') AS home_ownership, max(t) FILTER (WHERE column_name = 'purpose') AS purpose, max(t) FILTER (WHERE column_name = 'loan_status') AS loan_status, max(t) FILTER (WHERE column_name = 'notes') AS notes
  FROM cf GROUP BY rid
)
SELECT nw.application_id::BIGINT AS application_id, v.received_at, v.submitted_at, cw.branch_code, cw.applicant_ref,
       cw.gender, nw.age, cw.race, cw.marital_status, nw.annual_income, nw.loan_amount,
       nw.term_months::INTEGER AS term_months, nw.credit_score, nw.employment_years, cw.home_ownership, cw.purpose,
       v.self_employed, nw.interest_rate, nw.approval_score, cw.loan_status, cw.notes
FROM v JOIN nw USING (rid) JOIN cw USING (rid)
