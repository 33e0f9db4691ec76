-- uses: log_records
WITH placed AS (
    SELECT topic, hex(msg_key) AS key_hex, partition_no, count(*) AS uses
    FROM log_records
    WHERE octet_length(msg_key) > 0
    GROUP BY ALL
)
SELECT topic, key_hex, sum(uses)::BIGINT AS records, count(*)::INT AS partitions_used,
       first(partition_no ORDER BY uses DESC, partition_no) AS main_partition,
       records - max(uses) AS stray_records, partitions_used = 1 AS consistent
FROM placed
GROUP BY topic, key_hex
