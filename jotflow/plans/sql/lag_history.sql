WITH readings AS (
    SELECT group_id, topic, partition_no, seen_at, committed_offset,
           max(record_offset + 1) FILTER (record_ts <= seen_at) AS high_offset,
           coalesce(greatest(0, high_offset - greatest(committed_offset, min(record_offset))), 0) AS offset_lag
    FROM commits
    LEFT JOIN topic_log USING (topic, partition_no)
    GROUP BY group_id, topic, partition_no, seen_at, committed_offset
)
SELECT *, offset_lag - lag(offset_lag) OVER (PARTITION BY group_id, topic, partition_no ORDER BY seen_at) AS lag_change
FROM readings
