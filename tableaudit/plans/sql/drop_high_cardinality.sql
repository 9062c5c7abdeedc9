-- Categorical loan features and whether they exceed 50 distinct present values.
WITH lab AS (SELECT * FROM loan_applications WHERE loan_status IS NOT NULL),
cats AS (
  SELECT * FROM (
    SELECT received_at::VARCHAR AS received_at, submitted_at::VARCHAR AS submitted_at, branch_code,
           applicant_ref, gender, race, marital_status, home_ownership, purpose, notes
    FROM lab) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(DISTINCT v)::BIGINT AS distinct_count, count(DISTINCT v) > 50 AS dropped
FROM cats GROUP BY column_name
