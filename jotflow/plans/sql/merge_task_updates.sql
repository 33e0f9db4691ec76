-- uses: load_task_responses
WITH versions AS (
    SELECT *, true AS is_stored FROM tasks
    UNION ALL BY NAME
    SELECT *, false AS is_stored
    FROM load_task_responses
    JOIN (SELECT DISTINCT poll_id, fetched_at FROM task_polls) USING (poll_id)
    WHERE verdict = 'ok'
)
SELECT task_id, list_id, title, notes, status, hidden, updated_at,
       CASE WHEN is_stored THEN 'kept'
            WHEN task_id IN (SELECT task_id FROM tasks) THEN 'updated'
            ELSE 'inserted' END AS merge_result
FROM versions
QUALIFY row_number() OVER (
    PARTITION BY task_id
    ORDER BY updated_at DESC NULLS LAST, is_stored DESC, fetched_at DESC, poll_id DESC, item_no DESC) = 1
