-- Train minus test score of every user model; accuracy for loan models, r2 for salary models.
WITH acc AS (
  SELECT model_name, split,
         floor((count(*) FILTER (WHERE predicted = actual))::DOUBLE / count(*) * 10000 + 0.5) / 10000 AS score
  FROM loan_scores WHERE actual IS NOT NULL GROUP BY model_name, split
), s AS (
  SELECT model_name, split, actual_salary AS y, predicted_salary AS p
  FROM salary_scores WHERE actual_salary IS NOT NULL AND NOT isnan(actual_salary)
), r2 AS (
  SELECT model_name, split,
         floor(CASE WHEN var_pop(y) * count(*) > 0 THEN 1 - sum((y - p) * (y - p)) / (var_pop(y) * count(*))
                    WHEN sum((y - p) * (y - p)) = 0 THEN 1.0 ELSE 0.0 END * 10000 + 0.5) / 10000 AS score
  FROM s GROUP BY model_name, split
), both_tables AS (
  SELECT 'loan_scores' AS table_name, 'accuracy' AS metric, * FROM acc
  UNION ALL SELECT 'salary_scores', 'r2', * FROM r2
), wide AS (
  SELECT table_name, model_name, metric,
         max(score) FILTER (WHERE split = 'train') AS train_score, max(score) FILTER (WHERE split = 'test') AS test_score
  FROM both_tables GROUP BY ALL
)
SELECT table_name, model_name, metric, train_score, test_score,
       floor((train_score - test_score) * 10000 + 0.5) / 10000 AS gap,
       floor((train_score - test_score) * 10000 + 0.5) / 10000 > 0.15 AS overfitting
FROM wide
