-- uses: log_records
SELECT topic, partition_no, hex(msg_key) AS key_hex, record_offset, record_ts, md5(msg_value) AS value_md5
FROM log_records
WHERE msg_key IS NOT NULL
QUALIFY record_offset = max(record_offset) OVER (PARTITION BY topic, partition_no, msg_key)
