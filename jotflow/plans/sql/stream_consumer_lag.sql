-- uses: consumer_lag
SELECT group_id, topic, coalesce(max(group_lag), 0) AS total_lag,
       (count(*) FILTER (offset_lag > 0))::INT AS partitions_behind, coalesce(max(offset_lag), 0) AS worst_lag,
       first(partition_no ORDER BY offset_lag DESC, partition_no) FILTER (offset_lag > 0) AS worst_partition
FROM consumer_groups
LEFT JOIN consumer_lag USING (group_id, topic)
GROUP BY group_id, topic
