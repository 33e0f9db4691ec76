-- uses: select_task_list, task_messages
SELECT account_id, inbox_id, count(task_id) AS open_tasks,
       count(*) FILTER (outcome = 'published') AS published,
       count(*) FILTER (outcome = 'skipped') AS skipped,
       count(*) FILTER (outcome = 'rejected') AS rejected,
       count(*) FILTER (outcome = 'published' AND tags = '') AS untagged
FROM select_task_list
LEFT JOIN (SELECT * FROM task_messages WHERE origin = 'export') USING (account_id)
GROUP BY account_id, inbox_id
