-- uses: log_records
WITH top_keys AS (
    SELECT topic, partition_no, hex(msg_key) AS top_key_hex, count(*) AS uses
    FROM log_records
    WHERE msg_key IS NOT NULL
    GROUP BY topic, partition_no, msg_key
    QUALIFY row_number() OVER (PARTITION BY topic, partition_no ORDER BY uses DESC, top_key_hex) = 1
)
SELECT topic, partition_no, count(*) AS records, count(*) - count(msg_key) AS null_keys,
       count(DISTINCT msg_key) AS distinct_keys, sum(size_bytes)::BIGINT AS total_bytes,
       count(*) / sum(count(*)) OVER (PARTITION BY topic) AS topic_share,
       top_key_hex, coalesce(uses, 0) AS top_key_records
FROM log_records
LEFT JOIN top_keys USING (topic, partition_no)
GROUP BY topic, partition_no, top_key_hex, uses
