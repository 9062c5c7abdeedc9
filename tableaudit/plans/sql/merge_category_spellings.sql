-- Texts that differ from their category's most frequent trimmed text, in text columns of at most 50 values.
WITH v AS (
  SELECT 'loan_applications' AS table_name, 'branch_code' AS column_name, branch_code AS spelling FROM loan_applications
  UNION ALL SELECT 'loan_applications' AS table_name, 'applicant_ref' AS column_name, applicant_ref AS spelling FROM loan_applications
  UNION ALL SELECT 'loan_applications' AS table_name, 'gender' AS column_name, gender AS spelling FROM loan_applications
  UNION ALL SELECT 'loan_applications' AS table_name, 'race' AS column_name, race AS spelling FROM loan_applications
  UNION ALL SELECT 'loan_applications' AS table_name, 'marital_status' AS column_name, marital_status AS spelling FROM loan_applications
  UNION ALL SELECT 'loan_applications' AS table_name, 'home_ownership' AS column_name, home_ownership AS spelling FROM loan_applications
  UNION ALL SELECT 'loan_applications' AS table_name, 'purpose' AS column_name, purpose AS spelling FROM loan_applications
  UNION ALL SELECT 'loan_applications' AS table_name, 'loan_status' AS column_name, loan_status AS spelling FROM loan_applications
  UNION ALL SELECT 'loan_applications' AS table_name, 'notes' AS column_name, notes AS spelling FROM loan_applications
  UNION ALL SELECT 'career_profiles' AS table_name, 'gender' AS column_name, gender AS spelling FROM career_profiles
  UNION ALL SELECT 'career_profiles' AS table_name, 'ethnicity' AS column_name, ethnicity AS spelling FROM career_profiles
  UNION ALL SELECT 'career_profiles' AS table_name, 'highest_degree' AS column_name, highest_degree AS spelling FROM career_profiles
  UNION ALL SELECT 'career_profiles' AS table_name, 'field_of_study' AS column_name, field_of_study AS spelling FROM career_profiles
  UNION ALL SELECT 'career_profiles' AS table_name, 'skills' AS column_name, skills AS spelling FROM career_profiles
  UNION ALL SELECT 'career_profiles' AS table_name, 'city' AS column_name, city AS spelling FROM career_profiles
  UNION ALL SELECT 'career_profiles' AS table_name, 'recommended_career_path' AS column_name, recommended_career_path AS spelling FROM career_profiles
), c AS (
  SELECT table_name, column_name, spelling, count(*) AS rows, trim(spelling, ' ' || chr(9) || chr(10) || chr(13)) AS text
  FROM v WHERE spelling IS NOT NULL
  GROUP BY table_name, column_name, spelling
), few AS (
  SELECT table_name, column_name FROM c GROUP BY ALL HAVING count(*) <= 50
), t AS (
  SELECT table_name, column_name, lower(text) AS category, text, sum(rows) AS seen FROM c SEMI JOIN few USING (table_name, column_name)
  GROUP BY ALL
), best AS (
  SELECT DISTINCT ON (table_name, column_name, category) table_name, column_name, category, text AS replacement
  FROM t ORDER BY table_name, column_name, category, seen DESC, text
)
SELECT c.table_name, c.column_name, spelling, replacement, rows::BIGINT AS rows
FROM c JOIN best b ON c.table_name = b.table_name AND c.column_name = b.column_name AND lower(c.text) = b.category
WHERE spelling <> replacement
