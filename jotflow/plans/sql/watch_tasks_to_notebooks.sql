-- uses: task_entries
SELECT task_id, destination, entry_text
FROM task_entries
WHERE origin = 'poll'
