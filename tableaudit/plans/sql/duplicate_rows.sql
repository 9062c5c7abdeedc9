-- Rows of the labelled loan table equal to an earlier row in every column (NaN as null).
WITH lab AS (
  SELECT * REPLACE (
    CASE WHEN isnan(annual_income) THEN NULL ELSE annual_income END AS annual_income,
    CASE WHEN isnan(loan_amount) THEN NULL ELSE loan_amount END AS loan_amount,
    CASE WHEN isnan(employment_years) THEN NULL ELSE employment_years END AS employment_years,
    CASE WHEN isnan(interest_rate) THEN NULL ELSE interest_rate END AS interest_rate,
    CASE WHEN isnan(approval_score) THEN NULL ELSE approval_score END AS approval_score)
  FROM loan_applications WHERE loan_status IS NOT NULL
), agg AS (
  SELECT (SELECT count(*) FROM lab) AS n, (SELECT count(*) FROM (SELECT DISTINCT * FROM lab)) AS d
)
SELECT (n - d)::BIGINT AS duplicate_count,
       floor(100.0 * (n - d) / n * 100 + 0.5) / 100 AS duplicate_percent,
       n - d > 0 AS has_duplicates
FROM agg
