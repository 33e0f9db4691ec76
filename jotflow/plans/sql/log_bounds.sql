-- uses: log_records
WITH holes AS (
    SELECT *, record_offset - 1 - lag(record_offset) OVER (
        PARTITION BY topic, partition_no ORDER BY record_offset) AS hole
    FROM log_records
)
SELECT topic, partition_no, min(record_offset) AS low_offset, max(record_offset) + 1 AS high_offset,
       count(record_offset) AS records, coalesce(high_offset - low_offset - records, 0) AS missing_offsets,
       coalesce(max(hole), 0) AS longest_hole
FROM holes
FULL JOIN (SELECT topic, unnest(range(partition_count))::INT AS partition_no FROM topics) USING (topic, partition_no)
GROUP BY topic, partition_no
