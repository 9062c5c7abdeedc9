-- Training rows of the one-fifth loan split before and after the 20,000-row cap.
WITH n AS (SELECT count(*) AS n FROM loan_applications WHERE loan_status IS NOT NULL),
t AS (SELECT n, (n + 4) // 5 AS t FROM n)
SELECT (n - t)::BIGINT AS training_rows, least(n - t, 20000)::BIGINT AS sampled_rows, t::BIGINT AS test_rows,
       n - t > 20000 AS capped
FROM t
