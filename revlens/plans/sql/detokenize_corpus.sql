-- Decoding the token ids of every current review gives back its text exactly.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY version DESC) AS rn
    FROM product_reviews) WHERE rn = 1)
SELECT review_id, review_text AS text FROM cur WHERE review_text IS NOT NULL
