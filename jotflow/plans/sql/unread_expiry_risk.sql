-- uses: pending_records, expiring_records
WITH backlog AS (
    SELECT group_id, record_offset, if(is_compacted, NULL, expires_at) AS deadline,
           deadline >= TIMESTAMPTZ '2025-03-31 00:00:00+00' AS upcoming
    FROM pending_records
    JOIN expiring_records USING (topic, partition_no, record_offset)
)
SELECT group_id, topic, count(record_offset) AS pending, count(*) FILTER (NOT upcoming) AS expired,
       count(*) FILTER (upcoming AND deadline < TIMESTAMPTZ '2025-04-01 00:00:00+00') AS expiring,
       min(deadline) FILTER (upcoming) AS next_deadline
FROM consumer_groups
LEFT JOIN backlog USING (group_id)
GROUP BY group_id, topic
