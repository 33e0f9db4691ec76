-- uses: log_bounds
WITH latest AS (
    SELECT group_id, topic, partition_no, arg_max(committed_offset, seen_at) AS reading FROM commits GROUP BY ALL
), lags AS (
    SELECT group_id, topic, partition_no, if(reading >= 0, reading, NULL) AS committed_offset, low_offset, high_offset,
           greatest(0, high_offset - greatest(low_offset, committed_offset)) AS offset_lag
    FROM consumer_groups
    JOIN log_bounds USING (topic)
    LEFT JOIN latest USING (group_id, topic, partition_no)
    WHERE records > 0
)
SELECT *, (sum(offset_lag) OVER (PARTITION BY group_id))::BIGINT AS group_lag
FROM lags
