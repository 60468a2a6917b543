-- Per cleaned category: volume, distinct products, mean valid rating, share of fives.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY version DESC) AS rn
    FROM product_reviews) WHERE rn = 1),
cats AS (SELECT product_id,
                lower(regexp_replace(category, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')) AS category
         FROM products)
SELECT k.category, count(*) AS n_reviews, count(DISTINCT c.product_id) AS n_products,
       avg(rating) FILTER (WHERE rating BETWEEN 1 AND 5) AS avg_rating,
       CAST(count(*) FILTER (WHERE rating = 5) AS DOUBLE)
         / NULLIF(count(*) FILTER (WHERE rating BETWEEN 1 AND 5), 0) AS share_5
FROM cur c LEFT JOIN cats k USING (product_id)
GROUP BY k.category
