-- uses: task_messages
SELECT task_id, poll_id, category AS msg_key, title, content, tags, note_ts
FROM task_messages
WHERE origin = 'poll' AND outcome = 'published'
