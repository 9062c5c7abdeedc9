-- Largest-remainder test quotas per loan class for a one-fifth stratified split.
WITH c AS (SELECT loan_status AS label, count(*) AS m FROM loan_applications WHERE loan_status IS NOT NULL GROUP BY 1),
t AS (SELECT *, sum(m) OVER () AS n, (sum(m) OVER () + 4) // 5 AS t FROM c),
q AS (
  SELECT *, m * t // n + CASE WHEN row_number() OVER (ORDER BY m * t % n DESC, label) <= t - sum(m * t // n) OVER ()
                              THEN 1 ELSE 0 END AS quota
  FROM t
)
SELECT label AS class_label, m::BIGINT AS class_rows, quota::BIGINT AS test_rows, (m - quota)::BIGINT AS train_rows FROM q
