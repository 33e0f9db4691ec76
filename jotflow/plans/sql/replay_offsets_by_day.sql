-- uses: log_records
WITH starts AS (
    SELECT topic, partition_no, since,
           coalesce(min(record_offset) FILTER (log_date >= since), max(record_offset) + 1) AS start_offset
    FROM (SELECT *, unnest((SELECT list(DISTINCT log_date) FROM log_records)) AS since FROM log_records)
    GROUP BY topic, partition_no, since
)
SELECT topic, partition_no, since AS log_date, start_offset,
       count(*) FILTER (record_offset >= start_offset) AS records_to_read,
       coalesce(sum(size_bytes) FILTER (record_offset >= start_offset), 0)::BIGINT AS bytes_to_read
FROM starts
JOIN log_records USING (topic, partition_no)
GROUP BY topic, partition_no, since, start_offset
