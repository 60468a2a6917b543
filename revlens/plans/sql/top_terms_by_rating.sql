-- The 20 most frequent terms per rating, ties by term.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY version DESC) AS rn
    FROM product_reviews) WHERE rn = 1),
lab AS (SELECT * FROM cur WHERE review_text IS NOT NULL AND rating IS NOT NULL),
t AS (SELECT review_id, rating,
             unnest(regexp_extract_all(translate(lower(review_text), ',.', ''), '[\p{L}\p{N}_]{2,}')) AS term
      FROM lab),
c AS (SELECT rating, term, count(*) AS occurrences, count(DISTINCT review_id) AS reviews
      FROM t GROUP BY rating, term)
SELECT rating, CAST(row_number() OVER (PARTITION BY rating ORDER BY occurrences DESC, term) AS INTEGER) AS rank,
       term, occurrences, reviews
FROM c
QUALIFY rank <= 20
