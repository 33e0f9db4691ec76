-- uses: log_records
SELECT topic, partition_no, record_offset, size_bytes, size_bytes <= 1000000 AS accepted
FROM log_records
