-- uses: group_start_offsets, log_records, write_notebooks
SELECT group_id, topic, partition_no, start_offset,
       count(entry_text) FILTER (record_offset >= start_offset) AS written,
       count(*) FILTER (record_offset >= start_offset AND entry_text IS NULL) AS skipped,
       coalesce(sum(strlen(entry_text)) FILTER (record_offset >= start_offset), 0)::BIGINT AS entry_bytes,
       max(record_offset) + 1 AS next_offset
FROM group_start_offsets
JOIN log_records USING (topic, partition_no)
LEFT JOIN write_notebooks USING (topic, partition_no, record_offset)
GROUP BY group_id, topic, partition_no, start_offset
