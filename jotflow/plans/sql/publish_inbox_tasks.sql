-- uses: task_messages
SELECT task_id, 'notes.inbound' AS topic, category AS msg_key, title, content, category, tags,
       'google_tasks' AS source, note_ts
FROM task_messages
WHERE origin = 'export' AND outcome = 'published'
