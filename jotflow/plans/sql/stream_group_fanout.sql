-- uses: log_records
SELECT unnest(['first', 'second']) AS subscriber, topic, partition_no, count(*) AS records,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes, max(record_offset) + 1 AS next_offset
FROM log_records
GROUP BY topic, partition_no
