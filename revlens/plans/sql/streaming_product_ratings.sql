-- After the whole feed has streamed in: per product, current reviews and valid-rating mean.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY version DESC) AS rn
    FROM product_reviews) WHERE rn = 1)
SELECT product_id, count(*) AS n_reviews,
       count(*) FILTER (WHERE rating BETWEEN 1 AND 5) AS n_rated,
       avg(rating) FILTER (WHERE rating BETWEEN 1 AND 5) AS avg_rating,
       count(*) FILTER (WHERE rating IS NULL OR rating NOT BETWEEN 1 AND 5) AS n_invalid
FROM cur GROUP BY product_id
