-- Exact seeded split: the first ceil(0.2 n) labelled reviews in md5('42:' || id) order are test.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY version DESC) AS rn
    FROM product_reviews) WHERE rn = 1),
lab AS (SELECT * FROM cur WHERE review_text IS NOT NULL AND rating IS NOT NULL),
r AS (SELECT review_id,
             row_number() OVER (ORDER BY md5('42:' || CAST(review_id AS VARCHAR)), review_id) - 1 AS rk,
             count(*) OVER () AS n
      FROM lab)
SELECT review_id, CASE WHEN rk < ceil(CAST(0.2 AS DOUBLE) * n) THEN 'test' ELSE 'train' END AS split
FROM r
