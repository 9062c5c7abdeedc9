-- Applications whose earliest and latest row differ, with the differing columns (NaN as null).
WITH d AS (
  SELECT DISTINCT ON (application_id, received_at) * REPLACE (
    CASE WHEN isnan(annual_income) THEN NULL ELSE annual_income END AS annual_income,
    CASE WHEN isnan(loan_amount) THEN NULL ELSE loan_amount END AS loan_amount,
    CASE WHEN isnan(employment_years) THEN NULL ELSE employment_years END AS employment_years,
    CASE WHEN isnan(interest_rate) THEN NULL ELSE interest_rate END AS interest_rate,
    CASE WHEN isnan(approval_score) THEN NULL ELSE approval_score END AS approval_score)
  FROM loan_applications
), v AS (
  SELECT *, count(*) OVER (PARTITION BY application_id) AS versions,
         min(received_at) OVER (PARTITION BY application_id) AS first_received,
         max(received_at) OVER (PARTITION BY application_id) AS last_received
  FROM d
), c AS (
  SELECT f.application_id, f.versions::BIGINT AS versions, f.first_received, f.last_received, concat_ws(',',
         CASE WHEN f.submitted_at IS DISTINCT FROM l.submitted_at THEN 'submitted_at' END,
         CASE WHEN f.branch_code IS DISTINCT FROM l.branch_code THEN 'branch_code' END,
         CASE WHEN f.applicant_ref IS DISTINCT FROM l.applicant_ref THEN 'applicant_ref' END,
         CASE WHEN f.gender IS DISTINCT FROM l.gender THEN 'gender' END,
         CASE WHEN f.age IS DISTINCT FROM l.age THEN 'age' END,
         CASE WHEN f.race IS DISTINCT FROM l.race THEN 'race' END,
         CASE WHEN f.marital_status IS DISTINCT FROM l.marital_status THEN 'marital_status' END,
         CASE WHEN f.annual_income IS DISTINCT FROM l.annual_income THEN 'annual_income' END,
         CASE WHEN f.loan_amount IS DISTINCT FROM l.loan_amount THEN 'loan_amount' END,
         CASE WHEN f.term_months IS DISTINCT FROM l.term_months THEN 'term_months' END,
         CASE WHEN f.credit_score IS DISTINCT FROM l.credit_score THEN 'credit_score' END,
         CASE WHEN f.employment_years IS DISTINCT FROM l.employment_years THEN 'employment_years' END,
         CASE WHEN f.home_ownership IS DISTINCT FROM l.home_ownership THEN 'home_ownership' END,
         CASE WHEN f.purpose IS DISTINCT FROM l.purpose THEN 'purpose' END,
         CASE WHEN f.self_employed IS DISTINCT FROM l.self_employed THEN 'self_employed' END,
         CASE WHEN f.interest_rate IS DISTINCT FROM l.interest_rate THEN 'interest_rate' END,
         CASE WHEN f.approval_score IS DISTINCT FROM l.approval_score THEN 'approval_score' END,
         CASE WHEN f.loan_status IS DISTINCT FROM l.loan_status THEN 'loan_status' END,
         CASE WHEN f.notes IS DISTINCT FROM l.notes THEN 'notes' END) AS names
  FROM v f JOIN v l USING (application_id)
  WHERE f.received_at = f.first_received AND l.received_at = l.last_received
)
SELECT application_id, versions, first_received, last_received, string_split(names, ',') AS changed_columns
FROM c WHERE names <> ''
