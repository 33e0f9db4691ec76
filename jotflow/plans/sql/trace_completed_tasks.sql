-- uses: tagged_tasks, select_task_list, log_notes
WITH completed AS (
    SELECT task_id, clean_text = '' AND regexp_full_match(coalesce(notes, ''), '[\t-\r\x1c-\x1f\x85\pZ]*') AS is_empty
    FROM tagged_tasks
    WHERE status = 'completed' AND list_id IN (SELECT inbox_id FROM select_task_list)
)
SELECT task_id, count(DISTINCT (topic, partition_no, record_offset)) FILTER (note_id IS NOT NULL) AS copies,
       min(record_ts) AS first_stored_at, count(DISTINCT attempt_id) AS writes, min(attempted_at) AS first_written_at,
       CASE WHEN writes > 0 THEN 'written' WHEN copies > 0 THEN 'not_written'
            WHEN is_empty THEN 'empty' ELSE 'not_in_log' END AS fate
FROM completed
LEFT JOIN log_notes ON note_id = task_id
LEFT JOIN (SELECT * FROM attempts WHERE was_written) USING (topic, partition_no, record_offset)
GROUP BY task_id, is_empty
