-- Vocabulary of labelled reviews: code-point order index, document frequency, smoothed idf.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY version DESC) AS rn
    FROM product_reviews) WHERE rn = 1),
lab AS (SELECT * FROM cur WHERE review_text IS NOT NULL AND rating IS NOT NULL),
n AS (SELECT count(*) AS n FROM lab),
t AS (SELECT DISTINCT review_id,
             unnest(regexp_extract_all(translate(lower(review_text), ',.', ''), '[\p{L}\p{N}_]{2,}')) AS term
      FROM lab),
d AS (SELECT term, count(*) AS df FROM t GROUP BY term)
SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_index, df,
       ln((1 + n.n) / (1 + CAST(df AS DOUBLE))) + 1 AS idf
FROM d, n
