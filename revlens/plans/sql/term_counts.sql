-- Occurrences of every term (2+ letters, digits or underscores) in each labelled review.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY version DESC) AS rn
    FROM product_reviews) WHERE rn = 1),
lab AS (SELECT * FROM cur WHERE review_text IS NOT NULL AND rating IS NOT NULL),
t AS (SELECT review_id,
             unnest(regexp_extract_all(translate(lower(review_text), ',.', ''), '[\p{L}\p{N}_]{2,}')) AS term
      FROM lab)
SELECT review_id, term, count(*) AS count FROM t GROUP BY review_id, term
