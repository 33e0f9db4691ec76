-- uses: log_records
SELECT log_date, topic, count(*) AS records, count(*) - count(msg_value) AS null_values,
       coalesce(sum(octet_length(msg_key)), 0)::BIGINT AS key_bytes,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
       min(record_ts) AS first_ts, max(record_ts) AS last_ts
FROM log_records
GROUP BY log_date, topic
