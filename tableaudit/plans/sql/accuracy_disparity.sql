-- Largest minus smallest rounded group accuracy per user loan model and evaluated attribute.
WITH s AS (SELECT * FROM loan_scores WHERE actual IS NOT NULL),
attrs AS (
  SELECT 'gender' AS attribute, count(DISTINCT gender) AS d FROM s
  UNION ALL SELECT 'age', count(DISTINCT age) FROM s
  UNION ALL SELECT 'race', count(DISTINCT race) FROM s
), long AS (
  SELECT model_name, 'gender' AS attribute, gender AS group_value, predicted = actual AS ok FROM s WHERE split = 'test'
  UNION ALL SELECT model_name, 'age', age::VARCHAR, predicted = actual FROM s WHERE split = 'test'
  UNION ALL SELECT model_name, 'race', race, predicted = actual FROM s WHERE split = 'test'
), g AS (
  SELECT model_name, attribute, group_value, count(*) AS n, count(*) FILTER (WHERE ok) AS c
  FROM long WHERE attribute IN (SELECT attribute FROM attrs WHERE d <= 10)
  GROUP BY ALL
), t AS (
  SELECT *, count(*) OVER (PARTITION BY model_name, attribute) AS vals FROM g
), listed AS (
  SELECT model_name, attribute, floor(c / n * 10000 + 0.5) / 10000 AS acc
  FROM t WHERE vals >= 2 AND group_value IS NOT NULL AND n >= 5
)
SELECT model_name, attribute, count(*)::BIGINT AS groups,
       floor((max(acc) - min(acc)) * 10000 + 0.5) / 10000 AS max_minus_min,
       floor((max(acc) - min(acc)) * 10000 + 0.5) / 10000 > 0.1 AS disparity
FROM listed GROUP BY model_name, attribute
