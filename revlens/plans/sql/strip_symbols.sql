-- Current texts keeping only ASCII letters, digits and white space.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY version DESC) AS rn
    FROM product_reviews) WHERE rn = 1)
SELECT review_id, regexp_replace(review_text, '[^a-zA-Z0-9\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g') AS text
FROM cur WHERE review_text IS NOT NULL
