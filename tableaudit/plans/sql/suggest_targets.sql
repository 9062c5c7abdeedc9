-- Three likeliest prediction targets of each raw table, by the scoring rules.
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
), prof AS (
  SELECT table_name, position, column_name,
         count(DISTINCT val) AS d,
         (count(*) - count(val)) / count(*) AS missing_share,
         data_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'FLOAT', 'DOUBLE')
           OR (data_type = 'BOOLEAN' AND count(*) = count(val)) AS is_numeric
  FROM cells GROUP BY table_name, position, column_name, data_type
), scored AS (
  SELECT *,
    (CASE WHEN regexp_matches(lower(column_name), 'target|label|class|output|result|outcome|predict|y') THEN 40 ELSE 0 END
     + CASE WHEN position = max(position) OVER (PARTITION BY table_name) THEN 20 ELSE 0 END
     + CASE WHEN is_numeric AND d BETWEEN 2 AND 10 THEN 25 ELSE 0 END
     + CASE WHEN NOT is_numeric AND d BETWEEN 2 AND 20 THEN 20 ELSE 0 END
     - CASE WHEN missing_share > 0.3 THEN 30 ELSE 0 END
     - CASE WHEN d <= 1 THEN 50 ELSE 0 END)::INT AS score
  FROM prof
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY score DESC, position) AS rank FROM scored
)
SELECT table_name, rank::INT AS rank, column_name, score,
       CASE WHEN is_numeric THEN 'numerical' ELSE 'categorical' END AS column_type
FROM ranked WHERE rank <= 3
