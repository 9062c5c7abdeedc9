-- Rows and missing cells per submission month and column over the whole loan table.
WITH base AS (SELECT row_number() OVER () AS rid, * FROM loan_applications),
m AS (SELECT rid, strftime(submitted_at, '%Y-%m') AS month FROM base),
cols AS (SELECT column_name, data_type FROM duckdb_columns() WHERE table_name = 'loan_applications'),
txt AS (SELECT rid, COLUMNS(* EXCLUDE (rid))::VARCHAR FROM base),
cells AS (SELECT * FROM txt UNPIVOT INCLUDE NULLS (val FOR column_name IN (COLUMNS(* EXCLUDE (rid)))))
SELECT month, column_name, count(*)::BIGINT AS rows,
       (count(*) FILTER (WHERE val IS NULL OR (data_type = 'DOUBLE' AND val = 'nan')))::BIGINT AS missing_count
FROM cells JOIN m USING (rid) JOIN cols USING (column_name)
GROUP BY month, column_name
