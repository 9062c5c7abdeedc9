-- Exact distinct present values, missing share and numeric flag of every column of both raw tables.
WITH loan_cols AS (SELECT column_index::INT AS position, column_name, data_type FROM duckdb_columns() WHERE table_name = 'loan_applications'),
career_cols AS (SELECT column_index::INT AS position, column_name, data_type FROM duckdb_columns() WHERE table_name = 'career_profiles'),
loan_txt AS (SELECT COLUMNS(*)::VARCHAR FROM loan_applications),
career_txt AS (SELECT COLUMNS(*)::VARCHAR FROM career_profiles),
loan_cells AS (SELECT * FROM loan_txt UNPIVOT INCLUDE NULLS (val FOR column_name IN (COLUMNS(*)))),
career_cells AS (SELECT * FROM career_txt UNPIVOT INCLUDE NULLS (val FOR column_name IN (COLUMNS(*)))),
cells AS (
  SELECT 'loan_applications' AS table_name, c.position, c.column_name, c.data_type,
         CASE WHEN c.data_type = 'DOUBLE' AND x.val = 'nan' THEN NULL ELSE x.val END AS val
  FROM loan_cells x JOIN loan_cols c USING (column_name)
  UNION ALL
  SELECT 'career_profiles', c.position, c.column_name, c.data_type,
         CASE WHEN c.data_type = 'DOUBLE' AND x.val = 'nan' THEN NULL ELSE x.val END
  FROM career_cells x JOIN career_cols c USING (column_name)
)
SELECT table_name, position, column_name,
       count(DISTINCT CASE WHEN data_type = 'DOUBLE' THEN val::DOUBLE::VARCHAR ELSE val END)::BIGINT AS distinct_count,
       (count(*) - count(val)) / count(*) AS missing_share,
       data_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'FLOAT', 'DOUBLE')
         OR (data_type = 'BOOLEAN' AND count(*) = count(val)) AS is_numeric
FROM cells GROUP BY table_name, position, column_name, data_type
