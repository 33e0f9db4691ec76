-- uses: stream_notebooks, log_records
SELECT group_id, partition_no, record_offset, outcome, destination, entry_text
FROM consumer_groups
JOIN stream_notebooks n USING (topic)
WHERE topic = 'notes.inbound' AND NOT EXISTS (
    FROM log_records r
    WHERE offset_reset = 'latest' AND r.topic = n.topic AND r.partition_no = n.partition_no
      AND r.record_ts <= joined_at AND r.record_offset >= n.record_offset
)
