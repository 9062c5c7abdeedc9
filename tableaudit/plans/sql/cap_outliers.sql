-- IQR fences of each numeric loan column after distinct rows and median fills, and values clipped.
WITH d AS (
  SELECT DISTINCT * REPLACE (
    CASE WHEN isnan(annual_income) THEN NULL ELSE annual_income END AS annual_income, CASE WHEN isnan(loan_amount) THEN NULL ELSE loan_amount END AS loan_amount,
    CASE WHEN isnan(employment_years) THEN NULL ELSE employment_years END AS employment_years, CASE WHEN isnan(interest_rate) THEN NULL ELSE interest_rate END AS interest_rate,
    CASE WHEN isnan(approval_score) THEN NULL ELSE approval_score END AS approval_score)
  FROM loan_applications
), vals AS (
  SELECT row_number() OVER () AS rid, * FROM (
    SELECT application_id::DOUBLE AS application_id, age::DOUBLE AS age, annual_income, loan_amount,
           term_months::DOUBLE AS term_months, credit_score::DOUBLE AS credit_score, employment_years,
           interest_rate, approval_score
    FROM d)
), cells AS (SELECT * FROM vals UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (rid))))),
r1 AS (
  SELECT column_name, x, row_number() OVER (PARTITION BY column_name ORDER BY x) - 1 AS r,
         count(*) OVER (PARTITION BY column_name) AS m
  FROM cells WHERE x IS NOT NULL
), p1 AS (SELECT DISTINCT column_name, 0.5 * (m - 1) AS pos FROM r1),
k1 AS (
  SELECT p1.column_name, p1.pos - floor(p1.pos) AS t,
         max(x) FILTER (WHERE r = floor(p1.pos)) AS v0, max(x) FILTER (WHERE r = ceil(p1.pos)) AS v1
  FROM p1 JOIN r1 USING (column_name) GROUP BY p1.column_name, p1.pos
), med AS (
  SELECT column_name, CASE WHEN t >= 0.5 THEN v1 - (v1 - v0) * (1 - t) ELSE v0 + (v1 - v0) * t END AS med FROM k1
), filled AS (
  SELECT column_name, coalesce(x, med) AS x FROM cells LEFT JOIN med USING (column_name)
), r2 AS (
  SELECT column_name, x, row_number() OVER (PARTITION BY column_name ORDER BY x) - 1 AS r,
         count(*) OVER (PARTITION BY column_name) AS m
  FROM filled WHERE x IS NOT NULL
), probs AS (SELECT * FROM (VALUES (0.25), (0.75)) p(p)),
p2 AS (SELECT DISTINCT column_name, p, p * (m - 1) AS pos FROM r2, probs),
k2 AS (
  SELECT p2.column_name, p2.p, p2.pos - floor(p2.pos) AS t,
         max(x) FILTER (WHERE r = floor(p2.pos)) AS v0, max(x) FILTER (WHERE r = ceil(p2.pos)) AS v1
  FROM p2 JOIN r2 USING (column_name) GROUP BY p2.column_name, p2.p, p2.pos
), qs AS (
  SELECT column_name,
         max(CASE WHEN t >= 0.5 THEN v1 - (v1 - v0) * (1 - t) ELSE v0 + (v1 - v0) * t END) FILTER (WHERE p = 0.25) AS q1,
         max(CASE WHEN t >= 0.5 THEN v1 - (v1 - v0) * (1 - t) ELSE v0 + (v1 - v0) * t END) FILTER (WHERE p = 0.75) AS q3
  FROM k2 GROUP BY column_name
), f AS (
  SELECT column_name, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM qs WHERE q3 <> q1
)
SELECT column_name, lower, upper, count(*) FILTER (WHERE x < lower OR x > upper)::BIGINT AS clipped
FROM filled JOIN f USING (column_name)
GROUP BY column_name, lower, upper
HAVING clipped > 0
