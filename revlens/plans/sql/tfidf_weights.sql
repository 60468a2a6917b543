-- L2-normalized count x idf weight of every term in every labelled review.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY version DESC) AS rn
    FROM product_reviews) WHERE rn = 1),
lab AS (SELECT * FROM cur WHERE review_text IS NOT NULL AND rating IS NOT NULL),
n AS (SELECT count(*) AS n FROM lab),
t AS (SELECT review_id,
             unnest(regexp_extract_all(translate(lower(review_text), ',.', ''), '[\p{L}\p{N}_]{2,}')) AS term
      FROM lab),
c AS (SELECT review_id, term, count(*) AS cnt FROM t GROUP BY review_id, term),
d AS (SELECT term, count(*) AS df FROM c GROUP BY term),
v AS (SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_index,
             ln((1 + n.n) / (1 + CAST(df AS DOUBLE))) + 1 AS idf
      FROM d, n),
raw AS (SELECT c.review_id, c.term, v.term_index, c.cnt * v.idf AS raw FROM c JOIN v USING (term))
SELECT review_id, term, term_index, raw / sqrt(sum(raw * raw) OVER (PARTITION BY review_id)) AS weight
FROM raw
