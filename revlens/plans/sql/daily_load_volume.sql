-- Per UTC load day: rows, re-deliveries, new reviews and edits.
WITH d AS (SELECT review_id, version, count(*) AS copies, min(loaded_at) AS loaded_at
           FROM product_reviews GROUP BY review_id, version)
SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS day,
       CAST(sum(copies) AS BIGINT) AS n_rows, CAST(sum(copies - 1) AS BIGINT) AS n_redelivered,
       count(*) FILTER (WHERE version = 1) AS n_new, count(*) FILTER (WHERE version > 1) AS n_edits
FROM d GROUP BY 1
