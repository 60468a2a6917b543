-- After the whole feed has streamed in: distinct delivered rows per hour written and rating.
WITH d AS (SELECT DISTINCT * FROM product_reviews)
SELECT date_trunc('hour', reviewed_at) AS hour, rating, count(*) AS n
FROM d GROUP BY 1, 2
