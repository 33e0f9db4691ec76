-- uses: checked_records
SELECT *,
       coalesce(if(json_type(doc, '$.google_task_id') = 'VARCHAR', nullif(doc ->> '$.google_task_id', ''), NULL),
                if(json_type(doc, '$.id') = 'VARCHAR', nullif(doc ->> '$.id', ''), NULL)) AS note_id,
       coalesce(doc ->> '$.title', 'Untitled') AS title,
       coalesce(doc ->> '$.content', '') AS content,
       if(json_exists(doc, '$.category'), doc ->> '$.category', coalesce(nullif(key_text, ''), '_default')) AS category,
       doc ->> '$.tags[*]' AS tag_list,
       doc ->> '$.timestamp' AS note_ts,
       coalesce('id:' || note_id, 'at:' || concat_ws('/', topic, partition_no, record_offset)) AS note_key
FROM checked_records
WHERE reason IS NULL
