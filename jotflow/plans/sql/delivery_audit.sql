-- uses: log_records, committed_offsets
SELECT group_id, topic, partition_no, record_offset, count(DISTINCT attempt_id) AS tries,
       count(DISTINCT attempt_id) FILTER (was_written) AS writes,
       CASE WHEN writes >= 2 THEN 'duplicated'
            WHEN writes = 1 THEN 'written'
            WHEN committed_at IS NULL OR record_offset >= committed_offset THEN 'pending'
            WHEN bool_or(err IN ('bad_record', 'no_route')) THEN 'skipped'
            ELSE 'lost' END AS verdict
FROM (SELECT DISTINCT group_id, topic FROM attempts)
JOIN log_records USING (topic)
LEFT JOIN committed_offsets USING (group_id, topic, partition_no)
LEFT JOIN attempts USING (group_id, topic, partition_no, record_offset)
GROUP BY group_id, topic, partition_no, record_offset, committed_offset, committed_at
