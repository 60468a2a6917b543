-- Per month written: labelled reviews, distinct terms, terms first seen, running vocabulary size.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY version DESC) AS rn
    FROM product_reviews) WHERE rn = 1),
lab AS (SELECT *, CAST(date_trunc('month', reviewed_at) AS DATE) AS month
        FROM cur WHERE review_text IS NOT NULL AND rating IS NOT NULL),
t AS (SELECT DISTINCT month,
             unnest(regexp_extract_all(translate(lower(review_text), ',.', ''), '[\p{L}\p{N}_]{2,}')) AS term
      FROM lab),
first_seen AS (SELECT term, min(month) AS month FROM t GROUP BY term),
m AS (SELECT month, count(*) AS n_reviews FROM lab GROUP BY month),
nt AS (SELECT month, count(*) AS n_terms FROM t GROUP BY month),
nn AS (SELECT month, count(*) AS n_new_terms FROM first_seen GROUP BY month)
SELECT m.month, m.n_reviews, coalesce(nt.n_terms, 0) AS n_terms, coalesce(nn.n_new_terms, 0) AS n_new_terms,
       CAST(sum(coalesce(nn.n_new_terms, 0)) OVER (ORDER BY m.month) AS BIGINT) AS cumulative_terms
FROM m LEFT JOIN nt USING (month) LEFT JOIN nn USING (month)
