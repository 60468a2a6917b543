-- What cleaning does to current texts.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY version DESC) AS rn
    FROM product_reviews) WHERE rn = 1)
SELECT count(*) AS n_reviews,
       count(*) FILTER (WHERE review_text IS NULL) AS n_null_text,
       count(*) FILTER (WHERE regexp_matches(review_text, '[^\x{00}-\x{7f}]')) AS n_non_ascii,
       count(*) FILTER (WHERE regexp_replace(review_text, '[^a-zA-Z0-9\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g') <> review_text)
         AS n_changed_by_strip,
       count(*) FILTER (WHERE regexp_matches(regexp_replace(review_text, '[^a-zA-Z0-9\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'),
                                             '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]*$')) AS n_empty_after_strip,
       count(*) FILTER (WHERE review_text IS NOT NULL
                        AND len(regexp_extract_all(lower(review_text), '[\p{L}\p{N}_]{2,}')) = 0) AS n_no_terms
FROM cur
