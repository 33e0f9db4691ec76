-- uses: group_start_offsets, log_records
SELECT group_id, topic, partition_no, record_offset, record_ts, hex(msg_key) AS key_hex, hex(msg_value) AS value_hex
FROM group_start_offsets
JOIN log_records USING (topic, partition_no)
WHERE record_offset >= start_offset
