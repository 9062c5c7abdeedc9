-- Actual-by-predicted counts per user loan model on test rows, every label pair, zeros kept.
WITH t AS (SELECT * FROM loan_scores WHERE split = 'test' AND actual IS NOT NULL),
labels AS (SELECT DISTINCT model_name, actual AS label FROM t UNION SELECT DISTINCT model_name, predicted FROM t),
grid AS (SELECT a.model_name, a.label AS actual, p.label AS predicted FROM labels a JOIN labels p USING (model_name)),
c AS (SELECT model_name, actual, predicted, count(*) AS n FROM t GROUP BY ALL),
m AS (
  SELECT grid.model_name, grid.actual, grid.predicted, coalesce(c.n, 0) AS row_count
  FROM grid LEFT JOIN c USING (model_name, actual, predicted)
)
SELECT model_name, actual, predicted, row_count::BIGINT AS row_count,
       row_count / max(row_count) OVER (PARTITION BY model_name) AS share_of_max
FROM m
