-- uses: task_messages
SELECT task_id, category AS msg_key, msg_value, size_bytes, outcome = 'rejected' AS oversized
FROM task_messages
WHERE origin = 'export' AND outcome <> 'skipped'
