-- uses: consumer_lag, log_records
SELECT group_id, topic, partition_no, record_offset, record_ts,
       row_number() OVER (PARTITION BY group_id, partition_no ORDER BY record_offset) AS queue_no
FROM consumer_lag
JOIN log_records USING (topic, partition_no)
WHERE committed_offset IS NULL OR record_offset >= committed_offset
