-- Distinct rows of the raw loan table, NaN taken as null.
SELECT DISTINCT * REPLACE (
    CASE WHEN isnan(annual_income) THEN NULL ELSE annual_income END AS annual_income,
    CASE WHEN isnan(loan_amount) THEN NULL ELSE loan_amount END AS loan_amount,
    CASE WHEN isnan(employment_years) THEN NULL ELSE employment_years END AS employment_years,
    CASE WHEN isnan(interest_rate) THEN NULL ELSE interest_rate END AS interest_rate,
    CASE WHEN isnan(approval_score) THEN NULL ELSE approval_score END AS approval_score)
FROM loan_applications
