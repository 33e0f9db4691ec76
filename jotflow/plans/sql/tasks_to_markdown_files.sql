-- uses: tasks_to_notebooks
WITH earlier AS (SELECT destination, sum(strlen(file_text)) AS bytes FROM notebook_files GROUP BY destination)
SELECT task_id, destination,
       (coalesce(bytes, 0) + sum(strlen(entry_text)) OVER (notebook ORDER BY entry_no) - strlen(entry_text))::BIGINT
           AS start_byte,
       entry_text,
       (coalesce(bytes, 0) + sum(strlen(entry_text)) OVER notebook)::BIGINT AS notebook_bytes
FROM tasks_to_notebooks
LEFT JOIN earlier USING (destination)
WINDOW notebook AS (PARTITION BY destination)
