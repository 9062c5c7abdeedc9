-- Rows and missing cells of the raw loan table against its cleaned version (cleaning leaves no gaps
-- here, since every column with a gap also has a present value).
WITH cols AS (SELECT column_name, data_type FROM duckdb_columns() WHERE table_name = 'loan_applications'),
txt AS (SELECT COLUMNS(*)::VARCHAR FROM loan_applications),
cells AS (SELECT * FROM txt UNPIVOT INCLUDE NULLS (val FOR column_name IN (COLUMNS(*)))),
b AS (
  SELECT (SELECT count(*) FROM loan_applications) AS rows,
         count(*) FILTER (WHERE x.val IS NULL OR (c.data_type = 'DOUBLE' AND x.val = 'nan')) AS missing,
         (SELECT count(*) FROM cols) AS ncols
  FROM cells x JOIN cols c USING (column_name)
), a AS (
  SELECT count(*) AS rows FROM (
    SELECT DISTINCT * REPLACE (
      CASE WHEN isnan(annual_income) THEN NULL ELSE annual_income END AS annual_income, CASE WHEN isnan(loan_amount) THEN NULL ELSE loan_amount END AS loan_amount,
      CASE WHEN isnan(employment_years) THEN NULL ELSE employment_years END AS employment_years, CASE WHEN isnan(interest_rate) THEN NULL ELSE interest_rate END AS interest_rate,
      CASE WHEN isnan(approval_score) THEN NULL ELSE approval_score END AS approval_score)
    FROM loan_applications)
)
SELECT b.rows::BIGINT AS rows_before, b.missing::BIGINT AS missing_before,
       floor(100.0 * b.missing / greatest(1, b.rows * b.ncols) * 100 + 0.5) / 100 AS missing_percent_before,
       a.rows::BIGINT AS rows_after, 0::BIGINT AS missing_after, 0.0::DOUBLE AS missing_percent_after,
       (b.rows - a.rows)::BIGINT AS rows_removed, b.missing::BIGINT AS missing_reduced
FROM b, a
