-- The twenty largest career path classes (ties by label) and the class total.
WITH c AS (
  SELECT recommended_career_path AS class_label, count(*) AS row_count
  FROM career_profiles WHERE recommended_career_path IS NOT NULL GROUP BY 1
), r AS (
  SELECT *, row_number() OVER (ORDER BY row_count DESC, class_label) AS rank,
         count(*) OVER () AS total_classes FROM c
)
SELECT rank::INT AS rank, class_label, row_count::BIGINT AS row_count, total_classes::BIGINT AS total_classes
FROM r WHERE rank <= 20
