-- Weight per gender, race and label: expected rows if the label were independent, over actual rows.
WITH c AS (
  SELECT gender, race, loan_status, count(*) AS rows FROM loan_applications WHERE loan_status IS NOT NULL GROUP BY ALL
)
SELECT gender, race, loan_status, rows::BIGINT AS rows,
       (sum(rows) OVER (PARTITION BY gender, race) * sum(rows) OVER (PARTITION BY loan_status))::DOUBLE
       / (sum(rows) OVER () * rows)::DOUBLE AS weight
FROM c
