-- uses: consumer_lag, log_records
WITH starts AS (
    SELECT group_id, topic, partition_no,
           CASE WHEN committed_offset BETWEEN low_offset AND high_offset THEN 'saved'
                WHEN offset_reset = 'latest' THEN 'latest'
                ELSE 'earliest' END AS start_rule,
           CASE start_rule
               WHEN 'saved' THEN committed_offset
               WHEN 'earliest' THEN low_offset
               ELSE coalesce((SELECT max(record_offset) + 1 FROM log_records r
                              WHERE r.topic = g.topic AND r.partition_no = g.partition_no AND record_ts <= joined_at),
                             low_offset) END AS start_offset
    FROM consumer_lag g
    JOIN consumer_groups USING (group_id, topic)
)
SELECT starts.*, count(*) FILTER (record_offset >= start_offset) AS records_to_read
FROM starts
JOIN log_records USING (topic, partition_no)
GROUP BY ALL
