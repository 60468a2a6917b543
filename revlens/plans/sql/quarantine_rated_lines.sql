-- Malformed rated lines with their reason.
WITH t AS (SELECT line_id, file_name, line_no,
                  regexp_replace(line, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS s
           FROM rated_lines)
SELECT line_id, file_name, line_no,
       CASE WHEN s = '' THEN 'blank' WHEN strpos(s, ',') = 0 THEN 'no_comma' ELSE 'bad_rating' END AS reason
FROM t
WHERE s = '' OR strpos(s, ',') = 0
   OR NOT regexp_matches(regexp_extract(s, ',([^,]*)$', 1),
                         '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]*[+-]?\p{Nd}+(_\p{Nd}+)*[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]*$')
