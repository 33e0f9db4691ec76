-- uses: log_entries
SELECT topic, partition_no, record_offset, destination, entry_text
FROM log_entries
