-- Exact quartiles (linear interpolation at p*(m-1)) and fences of each numerical loan feature.
WITH lab AS (SELECT * FROM loan_applications WHERE loan_status IS NOT NULL),
vals AS (
  SELECT * FROM (
    SELECT application_id::DOUBLE AS application_id, age::DOUBLE AS age,
           annual_income, loan_amount, term_months::DOUBLE AS term_months,
           credit_score::DOUBLE AS credit_score, employment_years, interest_rate, approval_score
    FROM lab) UNPIVOT (x FOR column_name IN (COLUMNS(*)))
), present AS (SELECT column_name, x FROM vals WHERE x IS NOT NULL AND NOT isnan(x)),
ranked AS (
  SELECT column_name, x, row_number() OVER (PARTITION BY column_name ORDER BY x) - 1 AS r,
         count(*) OVER (PARTITION BY column_name) AS m
  FROM present
), probs AS (SELECT * FROM (VALUES (0.25), (0.75)) p(p)),
pos AS (
  SELECT DISTINCT column_name, m, p, p * (m - 1) AS pos FROM ranked, probs
), picked AS (
  SELECT pos.column_name, pos.p, pos.pos - floor(pos.pos) AS t,
         max(x) FILTER (WHERE r = floor(pos.pos)) AS v0, max(x) FILTER (WHERE r = ceil(pos.pos)) AS v1
  FROM pos JOIN ranked USING (column_name)
  GROUP BY pos.column_name, pos.p, pos.pos
), q AS (
  SELECT column_name, p,
         CASE WHEN t >= 0.5 THEN v1 - (v1 - v0) * (1 - t) ELSE v0 + (v1 - v0) * t END AS q
  FROM picked
), w AS (
  SELECT column_name, max(q) FILTER (WHERE p = 0.25) AS q1, max(q) FILTER (WHERE p = 0.75) AS q3
  FROM q GROUP BY column_name
)
SELECT column_name, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
FROM w
