-- Current reviews per rating value with shares.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY version DESC) AS rn
    FROM product_reviews) WHERE rn = 1)
SELECT rating, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM cur GROUP BY rating
