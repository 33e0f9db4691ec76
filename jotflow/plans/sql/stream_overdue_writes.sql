SELECT topic, partition_no, record_offset, make_timestamptz(epoch_us(record_ts) + 300000000) AS due_at,
       min(attempted_at) FILTER (was_written OR err IN ('bad_record', 'no_route')) AS settled_at
FROM topic_log
LEFT JOIN attempts USING (topic, partition_no, record_offset)
WHERE due_at < TIMESTAMPTZ '2025-03-31 00:00:00+00'
GROUP BY topic, partition_no, record_offset, due_at
HAVING settled_at IS NULL OR settled_at > due_at
