-- uses: expiring_records
SELECT topic, partition_no, record_offset, record_ts, expires_at
FROM expiring_records
WHERE NOT is_expired
