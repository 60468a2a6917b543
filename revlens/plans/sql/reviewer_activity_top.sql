-- The 100 most active reviewers by current reviews, ties by smaller id.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY version DESC) AS rn
    FROM product_reviews) WHERE rn = 1),
per AS (SELECT reviewer_id, count(*) AS n_reviews, count(DISTINCT product_id) AS n_products,
               avg(rating) FILTER (WHERE rating BETWEEN 1 AND 5) AS avg_rating,
               min(reviewed_at) AS first_at, max(reviewed_at) AS last_at
        FROM cur WHERE reviewer_id IS NOT NULL GROUP BY reviewer_id)
SELECT CAST(row_number() OVER (ORDER BY n_reviews DESC, reviewer_id) AS INTEGER) AS rank,
       reviewer_id, n_reviews, n_products, avg_rating, first_at, last_at
FROM per
QUALIFY rank <= 100
