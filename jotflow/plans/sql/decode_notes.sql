-- uses: log_notes
SELECT topic, partition_no, record_offset, note_id, title, content, category,
       coalesce(array_to_string(tag_list, ','), '') AS tags, len(tag_list)::INT AS tag_count, note_ts
FROM log_notes
