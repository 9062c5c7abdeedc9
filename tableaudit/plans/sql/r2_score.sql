-- Coefficient of determination of each user salary model per split.
WITH s AS (
  SELECT model_name, split, actual_salary AS y, predicted_salary AS p
  FROM salary_scores WHERE actual_salary IS NOT NULL AND NOT isnan(actual_salary)
), agg AS (
  SELECT model_name, split, count(*) AS rows, sum((y - p) * (y - p)) AS sse, var_pop(y) * count(*) AS sst
  FROM s GROUP BY model_name, split
)
SELECT model_name, split, rows::BIGINT AS rows,
       floor(CASE WHEN sst > 0 THEN 1 - sse / sst WHEN sse = 0 THEN 1.0 ELSE 0.0 END * 10000 + 0.5) / 10000 AS r2
FROM agg
