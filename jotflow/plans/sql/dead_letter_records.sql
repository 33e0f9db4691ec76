-- uses: checked_records
SELECT topic, partition_no, record_offset, reason, octet_length(msg_value) AS value_bytes
FROM checked_records
WHERE reason IS NOT NULL
