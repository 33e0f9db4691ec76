-- uses: log_records
SELECT topic, partition_no, record_offset, hex(msg_key) AS key_hex, md5(msg_value) AS value_md5,
       if(msg_key IS NULL, 0, count(*) OVER same_key - 1) AS replaced
FROM log_records
WINDOW same_key AS (PARTITION BY topic, partition_no, msg_key)
QUALIFY msg_key IS NULL OR record_offset = max(record_offset) OVER same_key
