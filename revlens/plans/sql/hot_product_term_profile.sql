-- Per product: labelled reviews, distinct terms, term occurrences and cleaned category.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY version DESC) AS rn
    FROM product_reviews) WHERE rn = 1),
lab AS (SELECT * FROM cur WHERE review_text IS NOT NULL AND rating IS NOT NULL),
t AS (SELECT product_id,
             unnest(regexp_extract_all(translate(lower(review_text), ',.', ''), '[\p{L}\p{N}_]{2,}')) AS term
      FROM lab),
r AS (SELECT product_id, count(*) AS n_reviews FROM lab GROUP BY product_id),
s AS (SELECT product_id, count(DISTINCT term) AS n_terms, count(*) AS total_terms FROM t GROUP BY product_id),
p AS (SELECT product_id,
             lower(regexp_replace(category, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')) AS category
      FROM products)
SELECT r.product_id, p.category, r.n_reviews, coalesce(s.n_terms, 0) AS n_terms,
       coalesce(s.total_terms, 0) AS total_terms
FROM r LEFT JOIN s USING (product_id) LEFT JOIN p USING (product_id)
