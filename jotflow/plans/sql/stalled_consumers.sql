-- uses: lag_history
WITH islands AS (
    SELECT *, seen_at = max(seen_at) OVER (PARTITION BY group_id, topic, partition_no) AS is_latest,
           row_number() OVER (PARTITION BY group_id, topic, partition_no ORDER BY seen_at) - row_number() OVER (
               PARTITION BY group_id, topic, partition_no, committed_offset, offset_lag > 0 ORDER BY seen_at) AS island
    FROM lag_history
)
SELECT group_id, topic, partition_no, min(seen_at) AS stalled_from, max(seen_at) AS stalled_to, count(*) AS readings,
       committed_offset, arg_max(offset_lag, seen_at) AS last_lag, bool_or(is_latest) AS ongoing
FROM islands
WHERE offset_lag > 0
GROUP BY group_id, topic, partition_no, committed_offset, island
HAVING count(*) >= 2
