WITH sends AS (
    SELECT *, count(*) OVER (PARTITION BY topic, partition_no, err) AS same_error
    FROM (SELECT DISTINCT * REPLACE (coalesce(partition_no, -1) AS partition_no) FROM receipts)
)
SELECT topic, partition_no, count(*) AS sends, count(err) AS failed,
       count(record_offset) FILTER (err IS NULL) AS confirmed,
       count(*) FILTER (err IS NULL AND record_offset IS NULL) AS unconfirmed,
       min(record_offset) FILTER (err IS NULL) AS min_offset, max(record_offset) FILTER (err IS NULL) AS max_offset,
       first(err ORDER BY same_error DESC, err) FILTER (err IS NOT NULL) AS top_error
FROM sends
GROUP BY topic, partition_no
