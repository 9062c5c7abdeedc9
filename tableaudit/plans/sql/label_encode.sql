-- Code of each distinct text of each categorical loan feature (missing as 'nan'), by code-point rank.
WITH lab AS (SELECT * FROM loan_applications WHERE loan_status IS NOT NULL),
cats AS (
  SELECT * FROM (
    SELECT received_at::VARCHAR AS received_at, submitted_at::VARCHAR AS submitted_at, branch_code,
           applicant_ref, gender, race, marital_status, home_ownership, purpose, notes
    FROM lab) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
), d AS (SELECT DISTINCT column_name, coalesce(v, 'nan') AS value FROM cats)
SELECT column_name, value, (row_number() OVER (PARTITION BY column_name ORDER BY value) - 1)::INT AS code FROM d
