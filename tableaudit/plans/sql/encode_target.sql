-- Code of each class label of the loan and career targets by code-point rank, with row counts.
WITH c AS (
  SELECT 'loan_applications' AS table_name, loan_status AS class_label, count(*) AS row_count
  FROM loan_applications WHERE loan_status IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'career_profiles', recommended_career_path, count(*)
  FROM career_profiles WHERE recommended_career_path IS NOT NULL GROUP BY 2
)
SELECT table_name, class_label, (row_number() OVER (PARTITION BY table_name ORDER BY class_label) - 1)::INT AS code,
       row_count::BIGINT AS row_count
FROM c
