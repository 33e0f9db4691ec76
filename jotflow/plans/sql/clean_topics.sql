-- uses: expiring_records, latest_per_key
WITH fates AS (
    SELECT *, CASE
        WHEN is_compacted THEN if(replaced IS NULL, 'compacted', 'kept')
        WHEN is_expired THEN 'expired'
        WHEN retention_bytes >= 0 AND retention_bytes < sum(size_bytes) OVER (
            PARTITION BY topic, partition_no, is_expired ORDER BY record_offset DESC) THEN 'trimmed'
        ELSE 'kept' END AS fate
    FROM expiring_records
    LEFT JOIN latest_per_key USING (topic, partition_no, record_offset)
)
SELECT topic, partition_no,
       count(*) FILTER (fate = 'compacted') AS compacted, count(*) FILTER (fate = 'expired') AS expired,
       count(*) FILTER (fate = 'trimmed') AS trimmed, count(*) FILTER (fate = 'kept') AS kept,
       coalesce(sum(size_bytes) FILTER (fate <> 'kept'), 0)::BIGINT AS bytes_freed,
       coalesce(min(record_offset) FILTER (fate = 'kept'), max(record_offset) + 1) AS low_offset,
       max(record_offset) + 1 AS high_offset
FROM fates
GROUP BY topic, partition_no
