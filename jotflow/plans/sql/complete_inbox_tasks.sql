-- uses: task_messages
SELECT DISTINCT task_id, list_id, title, notes, hidden, updated_at,
       if(outcome IN ('published', 'skipped'), 'completed', status) AS status,
       coalesce(outcome, 'untouched') AS outcome
FROM tasks
LEFT JOIN (SELECT task_id, outcome FROM task_messages WHERE origin = 'export') USING (task_id)
