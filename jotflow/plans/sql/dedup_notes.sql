-- uses: log_notes
SELECT topic, partition_no, record_offset, note_id, title, category,
       count(*) OVER (PARTITION BY note_key) AS copies, max(record_ts) OVER (PARTITION BY note_key) AS last_ts
FROM log_notes
QUALIFY row_number() OVER (PARTITION BY note_key ORDER BY record_ts, topic, partition_no, record_offset) = 1
