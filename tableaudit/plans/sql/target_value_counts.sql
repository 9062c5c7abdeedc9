-- Chart series: labelled loan rows per loan_status text.
SELECT loan_status AS class_label, count(*)::BIGINT AS row_count
FROM loan_applications WHERE loan_status IS NOT NULL GROUP BY 1
