-- Rates of favourable predictions per user loan model and listed group, and the gaps between groups.
WITH s AS (SELECT *, predicted = 'approved' AS p, actual = 'approved' AS a FROM loan_scores WHERE actual IS NOT NULL),
attrs AS (
  SELECT 'gender' AS attribute, count(DISTINCT gender) AS d FROM s
  UNION ALL SELECT 'age', count(DISTINCT age) FROM s
  UNION ALL SELECT 'race', count(DISTINCT race) FROM s
), long AS (
  SELECT model_name, 'gender' AS attribute, gender AS group_value, p, a FROM s WHERE split = 'test'
  UNION ALL SELECT model_name, 'age', age::VARCHAR, p, a FROM s WHERE split = 'test'
  UNION ALL SELECT model_name, 'race', race, p, a FROM s WHERE split = 'test'
), g AS (
  SELECT model_name, attribute, group_value, count(*) AS n, count(*) FILTER (WHERE p) AS chosen,
         count(*) FILTER (WHERE a) AS good, count(*) FILTER (WHERE p AND a) AS hits
  FROM long WHERE attribute IN (SELECT attribute FROM attrs WHERE d <= 10)
  GROUP BY ALL
), t AS (
  SELECT *, count(*) OVER (PARTITION BY model_name, attribute) AS vals FROM g
), r AS (
  SELECT model_name, attribute, group_value, n::BIGINT AS group_rows,
         floor(chosen / n * 10000 + 0.5) / 10000 AS approval_rate,
         CASE WHEN good > 0 THEN floor(hits / good * 10000 + 0.5) / 10000 END AS true_positive_rate,
         CASE WHEN n > good THEN floor((chosen - hits) / (n - good) * 10000 + 0.5) / 10000 END AS false_positive_rate
  FROM t WHERE vals >= 2 AND group_value IS NOT NULL AND n >= 5
), x AS (
  SELECT model_name, attribute,
         max(approval_rate) - min(approval_rate) AS parity,
         greatest(coalesce(max(true_positive_rate) - min(true_positive_rate), 0),
                  coalesce(max(false_positive_rate) - min(false_positive_rate), 0)) AS odds
  FROM r GROUP BY ALL
), y AS (
  SELECT model_name, attribute, floor(parity * 10000 + 0.5) / 10000 AS parity_gap,
         floor(odds * 10000 + 0.5) / 10000 AS odds_gap
  FROM x
)
SELECT model_name, attribute, group_value, group_rows, approval_rate, true_positive_rate, false_positive_rate,
       parity_gap, odds_gap, parity_gap > 0.1 OR odds_gap > 0.1 AS unfair
FROM r JOIN y USING (model_name, attribute)
