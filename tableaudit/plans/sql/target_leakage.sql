-- Features whose Pearson r with the coded loan_status exceeds 0.8 in magnitude.
WITH lab AS (
  SELECT row_number() OVER () AS rid, * FROM loan_applications WHERE loan_status IS NOT NULL
), y AS (
  SELECT rid, (dense_rank() OVER (ORDER BY loan_status) - 1)::DOUBLE AS y FROM lab
), cols AS (SELECT column_index::INT AS position, column_name, data_type FROM duckdb_columns() WHERE table_name = 'loan_applications'),
nums AS (
  SELECT * FROM (
    SELECT rid, application_id::DOUBLE AS application_id, age::DOUBLE AS age,
           annual_income, loan_amount, term_months::DOUBLE AS term_months,
           credit_score::DOUBLE AS credit_score, employment_years, interest_rate, approval_score
    FROM lab) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (rid))))
), nums_p AS (SELECT rid, column_name, CASE WHEN isnan(v) THEN NULL ELSE v END AS v FROM nums),
ranked AS (
  SELECT column_name, v, row_number() OVER (PARTITION BY column_name ORDER BY v) - 1 AS r,
         count(*) OVER (PARTITION BY column_name) AS m
  FROM nums_p WHERE v IS NOT NULL
), pos AS (SELECT DISTINCT column_name, 0.5 * (m - 1) AS pos FROM ranked),
picked AS (
  SELECT pos.column_name, pos.pos - floor(pos.pos) AS t,
         max(v) FILTER (WHERE r = floor(pos.pos)) AS v0, max(v) FILTER (WHERE r = ceil(pos.pos)) AS v1
  FROM pos JOIN ranked USING (column_name) GROUP BY pos.column_name, pos.pos
), med AS (
  SELECT column_name, CASE WHEN t >= 0.5 THEN v1 - (v1 - v0) * (1 - t) ELSE v0 + (v1 - v0) * t END AS median
  FROM picked
), num_x AS (
  SELECT rid, column_name, coalesce(v, median) AS x FROM nums_p LEFT JOIN med USING (column_name)
), cats AS (
  SELECT * FROM (
    SELECT rid, received_at::VARCHAR AS received_at, submitted_at::VARCHAR AS submitted_at, branch_code,
           applicant_ref, gender, race, marital_status, home_ownership, purpose, notes
    FROM lab) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (rid))))
), cat_x AS (
  SELECT rid, column_name, (dense_rank() OVER (PARTITION BY column_name ORDER BY coalesce(v, 'nan')) - 1)::DOUBLE AS x
  FROM cats
), bools AS (SELECT rid, 'self_employed' AS column_name, self_employed::INT::DOUBLE AS x FROM lab),
feats AS (SELECT * FROM num_x UNION ALL SELECT * FROM cat_x UNION ALL SELECT * FROM bools),
r AS (
  SELECT column_name,
         CASE WHEN stddev_pop(x) > 0 AND stddev_pop(y) > 0
              THEN covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) END AS r
  FROM feats JOIN y USING (rid) GROUP BY column_name
)
SELECT cols.position, column_name, floor(r * 10000 + 0.5) / 10000 AS r
FROM r JOIN cols USING (column_name)
WHERE abs(r) > 0.8
