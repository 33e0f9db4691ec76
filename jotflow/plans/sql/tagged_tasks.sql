WITH texts AS (SELECT DISTINCT *, concat(title, ' ', notes) AS whole FROM tasks)
SELECT *,
       [lower(tag) FOR tag IN regexp_extract_all(whole, '#([\pL\pN_]+)', 1)] AS tag_list,
       regexp_replace(
           regexp_replace(whole, '[\t-\r\x1c-\x1f\x85\pZ]*#[\pL\pN_]+', '', 'g'),
           '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS clean_text
FROM texts
