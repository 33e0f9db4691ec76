-- uses: delivery_audit, log_entries
WITH audited AS (SELECT * FROM delivery_audit JOIN log_entries USING (topic, partition_no, record_offset))
SELECT group_id, topic, partition_no, record_offset, note_id, destination, entry_text
FROM audited
ANTI JOIN (SELECT * FROM audited WHERE writes > 0) USING (group_id, note_id, destination)
WHERE verdict = 'lost'
QUALIFY row_number() OVER (
    PARTITION BY group_id, destination, note_key ORDER BY record_ts, topic, partition_no, record_offset) = 1
