-- Every (current review, problem) pair.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY version DESC) AS rn
    FROM product_reviews) WHERE rn = 1)
SELECT review_id, product_id, 'null_text' AS problem FROM cur WHERE review_text IS NULL
UNION ALL
SELECT review_id, product_id, 'blank_text' FROM cur
WHERE regexp_matches(review_text, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]*$')
UNION ALL
SELECT review_id, product_id, 'null_rating' FROM cur WHERE rating IS NULL
UNION ALL
SELECT review_id, product_id, 'rating_out_of_range' FROM cur WHERE rating NOT BETWEEN 1 AND 5
UNION ALL
SELECT review_id, product_id, 'unknown_product' FROM cur
WHERE product_id NOT IN (SELECT product_id FROM products)
