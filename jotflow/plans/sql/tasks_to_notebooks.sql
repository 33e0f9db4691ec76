-- uses: task_entries
SELECT task_id, destination, row_number() OVER (PARTITION BY destination ORDER BY ingest_ts, task_id) AS entry_no,
       entry_text
FROM task_entries
WHERE origin = 'export'
