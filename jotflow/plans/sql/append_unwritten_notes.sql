-- uses: log_entries
SELECT topic, partition_no, record_offset, destination, note_id, entry_text
FROM log_entries
ANTI JOIN notebook_entries USING (destination, note_id)
QUALIFY row_number() OVER (
    PARTITION BY destination, note_key ORDER BY record_ts, topic, partition_no, record_offset) = 1
