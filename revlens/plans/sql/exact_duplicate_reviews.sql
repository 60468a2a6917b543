-- Texts shared by two or more current reviews, compared lower-cased with white space collapsed.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY version DESC) AS rn
    FROM product_reviews) WHERE rn = 1),
k AS (SELECT review_id, product_id,
             regexp_replace(
               regexp_replace(lower(review_text),
                 '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'),
               '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+', ' ', 'g') AS norm_text
      FROM cur WHERE review_text IS NOT NULL)
SELECT norm_text, count(*) AS n_reviews, count(DISTINCT product_id) AS n_products,
       min(review_id) AS first_review_id
FROM k WHERE norm_text <> ''
GROUP BY norm_text HAVING count(*) >= 2
