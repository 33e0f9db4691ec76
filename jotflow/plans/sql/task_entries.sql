-- uses: task_messages
SELECT origin, task_id, ingest_ts, destination,
       concat(E'\n## ', title, E'\n\n*', note_ts, E'*\n\n',
              if(tags <> '', 'Tags: #' || array_to_string(tag_list, ', #') || E'\n\n', ''),
              if(content NOT IN ('', title), content || E'\n\n', ''), E'---\n') AS entry_text
FROM task_messages m
JOIN routes r ON r.category = if(m.category IN (SELECT category FROM routes), m.category, '_default')
WHERE outcome = 'published' AND destination <> ''
