SELECT DISTINCT *, make_timestamp(epoch_us(record_ts))::DATE AS log_date,
       coalesce(octet_length(msg_key), 0) + coalesce(octet_length(msg_value), 0) AS size_bytes
FROM topic_log
