-- Each month against all earlier ones: largest gap of cumulative shares (numbers), half the summed
-- differences of shares (texts of at most 50 values, booleans).
WITH l AS (
  SELECT *, strftime(submitted_at, '%Y-%m') AS month FROM loan_applications
), numbers AS (
  SELECT month, 'age' AS column_name, CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END AS x FROM l
  UNION ALL SELECT month, 'annual_income' AS column_name, CASE WHEN isnan(annual_income::DOUBLE) THEN NULL ELSE annual_income::DOUBLE END AS x FROM l
  UNION ALL SELECT month, 'loan_amount' AS column_name, CASE WHEN isnan(loan_amount::DOUBLE) THEN NULL ELSE loan_amount::DOUBLE END AS x FROM l
  UNION ALL SELECT month, 'term_months' AS column_name, CASE WHEN isnan(term_months::DOUBLE) THEN NULL ELSE term_months::DOUBLE END AS x FROM l
  UNION ALL SELECT month, 'credit_score' AS column_name, CASE WHEN isnan(credit_score::DOUBLE) THEN NULL ELSE credit_score::DOUBLE END AS x FROM l
  UNION ALL SELECT month, 'employment_years' AS column_name, CASE WHEN isnan(employment_years::DOUBLE) THEN NULL ELSE employment_years::DOUBLE END AS x FROM l
  UNION ALL SELECT month, 'interest_rate' AS column_name, CASE WHEN isnan(interest_rate::DOUBLE) THEN NULL ELSE interest_rate::DOUBLE END AS x FROM l
  UNION ALL SELECT month, 'approval_score' AS column_name, CASE WHEN isnan(approval_score::DOUBLE) THEN NULL ELSE approval_score::DOUBLE END AS x FROM l
), texts AS (
  SELECT month, 'branch_code' AS column_name, branch_code::VARCHAR AS x FROM l
  UNION ALL SELECT month, 'applicant_ref' AS column_name, applicant_ref::VARCHAR AS x FROM l
  UNION ALL SELECT month, 'gender' AS column_name, gender::VARCHAR AS x FROM l
  UNION ALL SELECT month, 'race' AS column_name, race::VARCHAR AS x FROM l
  UNION ALL SELECT month, 'marital_status' AS column_name, marital_status::VARCHAR AS x FROM l
  UNION ALL SELECT month, 'home_ownership' AS column_name, home_ownership::VARCHAR AS x FROM l
  UNION ALL SELECT month, 'purpose' AS column_name, purpose::VARCHAR AS x FROM l
  UNION ALL SELECT month, 'loan_status' AS column_name, loan_status::VARCHAR AS x FROM l
  UNION ALL SELECT month, 'notes' AS column_name, notes::VARCHAR AS x FROM l
  UNION ALL SELECT month, 'self_employed' AS column_name, self_employed::VARCHAR AS x FROM l
), cells AS (
  SELECT month, column_name, x IS NULL AS gap FROM numbers
  UNION ALL SELECT month, column_name, x IS NULL FROM texts
  WHERE column_name IN (SELECT column_name FROM texts GROUP BY 1 HAVING count(DISTINCT x) <= 50)
), per_month AS (
  SELECT month, column_name, count(*) AS n, count_if(gap) AS gaps FROM cells GROUP BY ALL
), sides AS (
  SELECT month, column_name, n, gaps, sum(n) OVER e AS e_n, sum(gaps) OVER e AS e_gaps FROM per_month
  WINDOW e AS (PARTITION BY column_name ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), number_steps AS (
  SELECT s.month, s.column_name, v.x, count_if(v.month = s.month) AS c, count_if(v.month < s.month) AS e
  FROM sides s JOIN numbers v ON v.column_name = s.column_name AND v.month <= s.month AND v.x IS NOT NULL
  GROUP BY ALL
), cumulative AS (
  SELECT month, column_name, sum(c) OVER w AS c, sum(e) OVER w AS e FROM number_steps
  WINDOW w AS (PARTITION BY month, column_name ORDER BY x)
), text_steps AS (
  SELECT s.month, s.column_name, v.x, count_if(v.month = s.month) AS c, count_if(v.month < s.month) AS e
  FROM sides s JOIN texts v ON v.column_name = s.column_name AND v.month <= s.month AND v.x IS NOT NULL
  GROUP BY ALL
), distances AS (
  SELECT month, column_name, max(abs(c / (n - gaps) - e / (e_n - e_gaps))) AS d FROM cumulative JOIN sides USING (month, column_name)
  WHERE n > gaps AND e_n > e_gaps GROUP BY ALL
  UNION ALL
  SELECT month, column_name, sum(abs(c / (n - gaps) - e / (e_n - e_gaps))) / 2 FROM text_steps JOIN sides USING (month, column_name)
  WHERE n > gaps AND e_n > e_gaps GROUP BY ALL
)
SELECT month, column_name, n::BIGINT AS rows, e_n::BIGINT AS earlier_rows, gaps / n AS missing_share,
       e_gaps / e_n AS earlier_missing_share, floor(d * 10000 + 0.5) / 10000 AS distance
FROM sides LEFT JOIN distances USING (month, column_name) WHERE e_n IS NOT NULL
