-- uses: log_notes
WITH numbered AS (
    SELECT *, try_cast(doc ->> '$.seq' AS BIGINT) AS seq
    FROM log_notes
    WHERE json_type(doc, '$.seq') IN ('BIGINT', 'UBIGINT') AND seq IS NOT NULL
), compared AS (
    SELECT topic, partition_no, record_offset, seq,
           lag(seq) OVER (PARTITION BY topic, partition_no ORDER BY record_offset) AS previous_seq,
           if(octet_length(msg_key) > 0,
              lag(seq) OVER (PARTITION BY topic, partition_no, msg_key ORDER BY record_offset),
              NULL) AS previous_key_seq
    FROM numbered
)
SELECT *, coalesce(seq < previous_key_seq, false) AS breaks_key_order
FROM compared
WHERE seq < previous_seq OR seq < previous_key_seq
