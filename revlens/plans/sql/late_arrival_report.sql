-- Per UTC month written: first versions, late arrivals (over 24 hours) and the longest delay.
WITH d AS (SELECT review_id, min(loaded_at) AS l, min(reviewed_at) AS r
           FROM product_reviews WHERE version = 1 GROUP BY review_id, version)
SELECT CAST(date_trunc('month', timezone('UTC', r)) AS DATE) AS month, count(*) AS n,
       count(*) FILTER (WHERE epoch(l) - epoch(r) > 86400) AS n_late,
       max(epoch(l) - epoch(r)) / 3600.0 AS max_delay_hours,
       CAST(count(*) FILTER (WHERE epoch(l) - epoch(r) > 86400) AS DOUBLE) / count(*) AS share_late
FROM d GROUP BY 1
