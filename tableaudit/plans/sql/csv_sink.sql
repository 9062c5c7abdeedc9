-- Header line, data lines and empty fields of the loan table written as CSV (null or NaN is empty).
WITH cols AS (SELECT column_name, column_index, data_type FROM duckdb_columns() WHERE table_name = 'loan_applications'),
txt AS (SELECT COLUMNS(*)::VARCHAR FROM loan_applications),
cells AS (SELECT * FROM txt UNPIVOT INCLUDE NULLS (val FOR column_name IN (COLUMNS(*))))
SELECT (SELECT string_agg(column_name, ',' ORDER BY column_index) FROM cols) AS header,
       (SELECT count(*) FROM loan_applications)::BIGINT AS data_rows,
       (SELECT count(*) FROM cells JOIN cols USING (column_name)
        WHERE val IS NULL OR (data_type = 'DOUBLE' AND val = 'nan'))::BIGINT AS empty_fields
