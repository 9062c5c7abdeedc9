-- Rows in, rows without a loan_status, rows left.
SELECT count(*)::BIGINT AS rows_in,
       (count(*) - count(loan_status))::BIGINT AS dropped,
       count(loan_status)::BIGINT AS rows_out
FROM loan_applications
