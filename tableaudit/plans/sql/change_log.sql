-- Every change the loan cleaning makes, one entry per step and column, or one already-clean entry.
WITH dm AS (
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
), mo AS (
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
), co AS (
  WITH d AS (
    SELECT DISTINCT * REPLACE (
      CASE WHEN isnan(annual_income) THEN NULL ELSE annual_income END AS annual_income, CASE WHEN isnan(loan_amount) THEN NULL ELSE loan_amount END AS loan_amount,
      CASE WHEN isnan(employment_years) THEN NULL ELSE employment_years END AS employment_years, CASE WHEN isnan(interest_rate) THEN NULL ELSE interest_rate END AS interest_rate,
      CASE WHEN isnan(approval_score) THEN NULL ELSE approval_score END AS approval_score)
    FROM loan_applications
  ), vals AS (
    SELECT row_number() OVER () AS rid, * FROM (
      SELECT application_id::DOUBLE AS application_id, age::DOUBLE AS age, annual_income, loan_amount,
             term_months::DOUBLE AS term_months, credit_score::DOUBLE AS credit_score, employment_years,
             interest_rate, approval_score
      FROM d)
  ), cells AS (SELECT * FROM vals UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (rid))))),
  r1 AS (
    SELECT column_name, x, row_number() OVER (PARTITION BY column_name ORDER BY x) - 1 AS r,
           count(*) OVER (PARTITION BY column_name) AS m
    FROM cells WHERE x IS NOT NULL
  ), p1 AS (SELECT DISTINCT column_name, 0.5 * (m - 1) AS pos FROM r1),
  k1 AS (
    SELECT p1.column_name, p1.pos - floor(p1.pos) AS t,
           max(x) FILTER (WHERE r = floor(p1.pos)) AS v0, max(x) FILTER (WHERE r = ceil(p1.pos)) AS v1
    FROM p1 JOIN r1 USING (column_name) GROUP BY p1.column_name, p1.pos
  ), med AS (
    SELECT column_name, CASE WHEN t >= 0.5 THEN v1 - (v1 - v0) * (1 - t) ELSE v0 + (v1 - v0) * t END AS med FROM k1
  ), filled AS (
    SELECT column_name, coalesce(x, med) AS x FROM cells LEFT JOIN med USING (column_name)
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
  )
  SELECT column_name, lower, upper, count(*) FILTER (WHERE x < lower OR x > upper)::BIGINT AS clipped
  FROM filled JOIN f USING (column_name)
  GROUP BY column_name, lower, upper
  HAVING clipped > 0
), cols AS (
  SELECT column_index::INT AS position, column_name FROM duckdb_columns() WHERE table_name = 'loan_applications'
), dup AS (
  SELECT (SELECT count(*) FROM loan_applications)
         - (SELECT count(*) FROM (SELECT DISTINCT * REPLACE (CASE WHEN isnan(annual_income) THEN NULL ELSE annual_income END AS annual_income, CASE WHEN isnan(loan_amount) THEN NULL ELSE loan_amount END AS loan_amount, CASE WHEN isnan(employment_years) THEN NULL ELSE employment_years END AS employment_years, CASE WHEN isnan(interest_rate) THEN NULL ELSE interest_rate END AS interest_rate, CASE WHEN isnan(approval_score) THEN NULL ELSE approval_score END AS approval_score) FROM loan_applications)) AS removed
), entries AS (
  SELECT 1 AS step_order, 'drop_duplicates' AS step, NULL::INT AS position, NULL::VARCHAR AS column_name,
         removed::BIGINT AS affected, NULL::DOUBLE AS fill_number, NULL::VARCHAR AS fill_text,
         NULL::DOUBLE AS lower, NULL::DOUBLE AS upper
  FROM dup WHERE removed > 0
  UNION ALL
  SELECT 2, 'impute_median', cols.position, dm.column_name, dm.filled, dm.fill_value, NULL, NULL, NULL
  FROM dm JOIN cols USING (column_name)
  UNION ALL
  SELECT 3, 'impute_mode', cols.position, mo.column_name, mo.filled, NULL, mo.fill_value, NULL, NULL
  FROM mo JOIN cols USING (column_name)
  UNION ALL
  SELECT 4, 'cap_outliers', cols.position, co.column_name, co.clipped, NULL, NULL, co.lower, co.upper
  FROM co JOIN cols USING (column_name)
)
SELECT step_order::INT AS step_order, step, position, column_name, affected, fill_number, fill_text, lower, upper
FROM entries
UNION ALL
SELECT 0, 'already_clean', NULL, NULL, 0, NULL, NULL, NULL, NULL WHERE NOT EXISTS (SELECT 1 FROM entries)
