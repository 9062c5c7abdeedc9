-- Loan rows arriving more than once, keyed by application and arrival time.
SELECT application_id, received_at, (count(*) - 1)::BIGINT AS extra_copies
FROM loan_applications GROUP BY application_id, received_at HAVING count(*) > 1
