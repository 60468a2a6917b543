-- Latest version of every review, re-deliveries collapsed.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY version DESC) AS rn
    FROM product_reviews) WHERE rn = 1)
SELECT review_id, product_id, reviewer_id, review_text, rating, reviewed_at, loaded_at,
       version, lang, source, helpful_votes
FROM cur
