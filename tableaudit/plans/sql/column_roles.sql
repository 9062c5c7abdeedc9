-- Role of each column of the labelled loan table.
WITH cols AS (
  SELECT column_index::INT AS position, column_name, data_type
  FROM duckdb_columns() WHERE table_name = 'loan_applications'
), lab AS (SELECT * FROM loan_applications WHERE loan_status IS NOT NULL)
SELECT position, column_name,
       CASE WHEN column_name = 'loan_status' THEN 'target'
            WHEN data_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'FLOAT', 'DOUBLE') THEN 'numerical'
            WHEN data_type = 'BOOLEAN' AND (SELECT count(*) - count(self_employed) FROM lab) = 0 THEN 'boolean'
            ELSE 'categorical' END AS role
FROM cols
