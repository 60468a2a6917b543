-- Current reviews per trimmed, lower-cased language tag and channel: volume, labelled, mean valid rating.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY version DESC) AS rn
    FROM product_reviews) WHERE rn = 1)
SELECT lower(regexp_replace(lang, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')) AS lang,
       lower(regexp_replace(source, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')) AS source,
       count(*) AS n_reviews,
       count(*) FILTER (WHERE review_text IS NOT NULL AND rating IS NOT NULL) AS n_labelled,
       avg(rating) FILTER (WHERE rating BETWEEN 1 AND 5) AS avg_rating
FROM cur GROUP BY 1, 2
