-- Per rating: labelled reviews, mean and max length in code points, mean term count.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY version DESC) AS rn
    FROM product_reviews) WHERE rn = 1),
lab AS (SELECT * FROM cur WHERE review_text IS NOT NULL AND rating IS NOT NULL),
t AS (SELECT rating, length(review_text) AS chars,
             len(regexp_extract_all(translate(lower(review_text), ',.', ''), '[\p{L}\p{N}_]{2,}')) AS nt
      FROM lab)
SELECT rating, count(*) AS n, avg(chars) AS avg_chars, CAST(max(chars) AS BIGINT) AS max_chars,
       avg(nt) AS avg_terms, count(*) FILTER (WHERE nt = 0) AS n_no_terms
FROM t GROUP BY rating
