-- Rows per loan_status class (null included) and each class's share of labelled rows.
SELECT loan_status AS class_label, count(*)::BIGINT AS row_count,
       CASE WHEN loan_status IS NOT NULL
            THEN count(*) / (SELECT count(loan_status) FROM loan_applications) END AS share
FROM loan_applications GROUP BY loan_status
