-- Reviewers with five or more valid-rated current reviews: mean rating and mean gap to the product mean.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY version DESC) AS rn
    FROM product_reviews) WHERE rn = 1),
v AS (SELECT * FROM cur WHERE rating BETWEEN 1 AND 5),
m AS (SELECT product_id, avg(rating) AS product_mean FROM v GROUP BY product_id)
SELECT reviewer_id, count(*) AS n_reviews, avg(rating) AS avg_rating,
       avg(rating - product_mean) AS avg_bias
FROM v JOIN m USING (product_id)
WHERE reviewer_id IS NOT NULL
GROUP BY reviewer_id HAVING count(*) >= 5
