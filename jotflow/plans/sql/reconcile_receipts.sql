-- uses: log_records, log_bounds
SELECT DISTINCT receipt_id, topic, acks,
       CASE WHEN err IS NOT NULL THEN 'failed'
            WHEN partition_no IS NULL OR record_offset IS NULL THEN 'unconfirmed'
            WHEN record_ts IS NOT NULL AND receipts.msg_key IS NOT DISTINCT FROM log_records.msg_key THEN 'stored'
            WHEN record_ts IS NOT NULL THEN 'other_record'
            WHEN record_offset < low_offset THEN 'expired'
            ELSE 'missing' END AS verdict,
       if(verdict = 'stored', record_ts, NULL) AS stored_at
FROM receipts
LEFT JOIN log_records USING (topic, partition_no, record_offset)
LEFT JOIN log_bounds USING (topic, partition_no)
