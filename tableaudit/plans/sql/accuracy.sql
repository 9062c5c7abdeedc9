-- Accuracy of each user loan model per split, rows with a null actual ignored.
SELECT model_name, split, count(*)::BIGINT AS rows, count(*) FILTER (WHERE predicted = actual)::BIGINT AS correct,
       floor((count(*) FILTER (WHERE predicted = actual))::DOUBLE / count(*) * 10000 + 0.5) / 10000 AS accuracy
FROM loan_scores WHERE actual IS NOT NULL GROUP BY model_name, split
