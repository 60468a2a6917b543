-- Per product: current reviews, valid ratings, their mean and sample spread.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY version DESC) AS rn
    FROM product_reviews) WHERE rn = 1)
SELECT c.product_id, p.title, count(*) AS n_reviews,
       count(*) FILTER (WHERE rating BETWEEN 1 AND 5) AS n_rated,
       avg(rating) FILTER (WHERE rating BETWEEN 1 AND 5) AS avg_rating,
       stddev_samp(rating) FILTER (WHERE rating BETWEEN 1 AND 5) AS stddev_rating,
       count(*) FILTER (WHERE rating IS NULL OR rating NOT BETWEEN 1 AND 5) AS n_invalid
FROM cur c LEFT JOIN products p USING (product_id)
GROUP BY c.product_id, p.title
