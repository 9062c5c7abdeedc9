-- Groups of one to three attribute values with an accuracy over 0.1 below that of the model's other test rows.
WITH a AS (
  SELECT DISTINCT ON (application_id) * FROM loan_applications ORDER BY application_id, received_at DESC
), s AS (
  SELECT model_name, predicted = actual AS hit, a.gender, a.race, a.marital_status, a.home_ownership, a.purpose, a.term_months, a.self_employed
  FROM loan_scores LEFT JOIN a USING (application_id) WHERE split = 'test' AND actual IS NOT NULL
), g AS (
  SELECT model_name, list_filter(['gender=' || gender,
           'race=' || race,
           'marital_status=' || marital_status,
           'home_ownership=' || home_ownership,
           'purpose=' || purpose,
           'term_months=' || term_months,
           'self_employed=' || self_employed], lambda x: x IS NOT NULL) AS conditions,
         grouping(gender, race, marital_status, home_ownership, purpose, term_months, self_employed) AS unused, count(*) AS n, count_if(hit) AS hits
  FROM s GROUP BY GROUPING SETS (
    (model_name, gender), (model_name, race), (model_name, marital_status), (model_name, home_ownership), (model_name, purpose), (model_name, term_months), (model_name, self_employed),
    (model_name, gender, race), (model_name, gender, marital_status), (model_name, gender, home_ownership), (model_name, gender, purpose), (model_name, gender, term_months), (model_name, gender, self_employed), (model_name, race, marital_status), (model_name, race, home_ownership), (model_name, race, purpose), (model_name, race, term_months), (model_name, race, self_employed), (model_name, marital_status, home_ownership), (model_name, marital_status, purpose), (model_name, marital_status, term_months), (model_name, marital_status, self_employed), (model_name, home_ownership, purpose), (model_name, home_ownership, term_months), (model_name, home_ownership, self_employed), (model_name, purpose, term_months), (model_name, purpose, self_employed), (model_name, term_months, self_employed),
    (model_name, gender, race, marital_status), (model_name, gender, race, home_ownership), (model_name, gender, race, purpose), (model_name, gender, race, term_months), (model_name, gender, race, self_employed), (model_name, gender, marital_status, home_ownership), (model_name, gender, marital_status, purpose), (model_name, gender, marital_status, term_months), (model_name, gender, marital_status, self_employed), (model_name, gender, home_ownership, purpose), (model_name, gender, home_ownership, term_months), (model_name, gender, home_ownership, self_employed), (model_name, gender, purpose, term_months), (model_name, gender, purpose, self_employed), (model_name, gender, term_months, self_employed), (model_name, race, marital_status, home_ownership), (model_name, race, marital_status, purpose), (model_name, race, marital_status, term_months), (model_name, race, marital_status, self_employed), (model_name, race, home_ownership, purpose), (model_name, race, home_ownership, term_months), (model_name, race, home_ownership, self_employed), (model_name, race, purpose, term_months), (model_name, race, purpose, self_employed), (model_name, race, term_months, self_employed), (model_name, marital_status, home_ownership, purpose), (model_name, marital_status, home_ownership, term_months), (model_name, marital_status, home_ownership, self_employed), (model_name, marital_status, purpose, term_months), (model_name, marital_status, purpose, self_employed), (model_name, marital_status, term_months, self_employed), (model_name, home_ownership, purpose, term_months), (model_name, home_ownership, purpose, self_employed), (model_name, home_ownership, term_months, self_employed), (model_name, purpose, term_months, self_employed))
), m AS (
  SELECT model_name, count(*) AS all_n, count_if(hit) AS all_hits FROM s GROUP BY 1
), r AS (
  SELECT model_name, conditions, n AS group_rows, floor(hits / n * 10000 + 0.5) / 10000 AS accuracy,
         floor((all_hits - hits) / (all_n - n) * 10000 + 0.5) / 10000 AS rest_accuracy
  FROM g JOIN m USING (model_name)
  WHERE len(conditions) = 7 - bit_count(unused) AND n >= 5 AND 100 * n >= all_n AND all_n > n
), w AS (
  SELECT *, floor((rest_accuracy - accuracy) * 10000 + 0.5) / 10000 AS gap FROM r
  WHERE floor((rest_accuracy - accuracy) * 10000 + 0.5) / 10000 > 0.1
)
SELECT model_name, conditions, group_rows::BIGINT AS group_rows, accuracy, rest_accuracy, gap FROM w
WHERE NOT EXISTS (SELECT 1 FROM w p WHERE p.model_name = w.model_name AND len(p.conditions) < len(w.conditions)
                  AND list_has_all(w.conditions, p.conditions))
