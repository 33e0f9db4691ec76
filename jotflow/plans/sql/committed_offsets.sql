WITH ordered AS (
    SELECT *, lag(record_offset) OVER (
        PARTITION BY group_id, topic, partition_no, was_committed ORDER BY attempted_at, attempt_id) AS offset_before
    FROM (SELECT DISTINCT * FROM attempts)
)
SELECT group_id, topic, partition_no,
       coalesce(last(record_offset + 1 ORDER BY attempted_at, attempt_id) FILTER (was_committed), -1001)
           AS committed_offset,
       max(attempted_at) FILTER (was_committed) AS committed_at,
       count(*) FILTER (was_committed) AS commit_count,
       count(*) FILTER (was_committed AND record_offset < offset_before) AS rewinds
FROM ordered
GROUP BY group_id, topic, partition_no
