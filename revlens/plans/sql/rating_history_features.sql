-- Each labelled review beside every other review loaded before it was written.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY version DESC) AS rn
    FROM product_reviews) WHERE rn = 1),
labelled AS (
  SELECT * FROM cur WHERE review_text IS NOT NULL AND rating IS NOT NULL),
known AS (
  SELECT l.review_id, p.review_id AS other,
         max({'version': p.version, 'product_id': p.product_id, 'reviewer_id': p.reviewer_id, 'rating': p.rating}) AS v
  FROM labelled l JOIN product_reviews p ON p.loaded_at < l.reviewed_at AND p.review_id <> l.review_id
  GROUP BY ALL)
SELECT l.review_id,
       count(*) FILTER (k.v.product_id = l.product_id) AS product_n,
       avg(k.v.rating) FILTER (k.v.product_id = l.product_id) AS product_avg,
       count(*) FILTER (k.v.reviewer_id = l.reviewer_id) AS reviewer_n,
       avg(k.v.rating) FILTER (k.v.reviewer_id = l.reviewer_id) AS reviewer_avg
FROM labelled l LEFT JOIN known k ON k.review_id = l.review_id AND k.v.rating BETWEEN 1 AND 5
GROUP BY l.review_id
