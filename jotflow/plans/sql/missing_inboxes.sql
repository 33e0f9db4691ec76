-- uses: select_task_list
WITH alike AS (
    SELECT account_id, list_id, title
    FROM task_lists
    WHERE lower(regexp_replace(title, '[\t-\r\x85\p{Z}]+', '', 'g')) = 'kafkainbox'
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY list_position, list_id) = 1
)
SELECT account_id, lists, list_id AS similar_list_id, title AS similar_title
FROM (SELECT account_id, count(*) AS lists FROM task_lists GROUP BY account_id)
JOIN select_task_list USING (account_id)
LEFT JOIN alike USING (account_id)
WHERE inbox_id IS NULL
