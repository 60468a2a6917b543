-- Zero-based labels: rating minus one, unchecked.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY version DESC) AS rn
    FROM product_reviews) WHERE rn = 1)
SELECT review_id, rating, rating - 1 AS label FROM cur
