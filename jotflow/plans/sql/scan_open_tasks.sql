-- uses: select_task_list
SELECT DISTINCT task_id, account_id, list_id, title, notes, ingest_ts
FROM tasks
JOIN select_task_list ON list_id = inbox_id
WHERE status <> 'completed' AND hidden IS NOT TRUE
