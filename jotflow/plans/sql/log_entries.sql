-- uses: routed_notes
SELECT *, concat(
    E'\n## ', title, E'\n\n*', coalesce(nullif(note_ts, ''), '2025-03-31 00:00'), E'*\n\n',
    if(len(tag_list) > 0, 'Tags: #' || array_to_string(tag_list, ', #') || E'\n\n', ''),
    if(content = ''
       OR regexp_replace(content, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')
          = regexp_replace(title, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'),
       '', content || E'\n\n'),
    E'---\n') AS entry_text
FROM routed_notes
WHERE destination IS NOT NULL
