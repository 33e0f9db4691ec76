-- uses: log_records
SELECT topic, partition_no, record_offset, size_bytes,
       (sum(size_bytes) OVER (PARTITION BY topic, partition_no ORDER BY record_offset DESC))::BIGINT AS bytes_from_end
FROM log_records
LEFT JOIN topics USING (topic)
QUALIFY coalesce(retention_bytes, -1) < 0 OR bytes_from_end <= retention_bytes
