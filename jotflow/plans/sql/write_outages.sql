WITH writes AS (
    SELECT *, lead(attempted_at) OVER in_order AS next_at,
           bool_or(was_written) OVER (PARTITION BY group_id, topic, partition_no, record_offset) AS ever_written,
           row_number() OVER in_order
               - row_number() OVER (PARTITION BY group_id, was_written ORDER BY attempted_at, attempt_id) AS island
    FROM (SELECT DISTINCT * FROM attempts WHERE was_written OR err = 'write_failed')
    WINDOW in_order AS (PARTITION BY group_id ORDER BY attempted_at, attempt_id)
)
SELECT group_id, first(attempt_id ORDER BY attempted_at, attempt_id) AS first_attempt_id,
       min(attempted_at) AS started_at, max(attempted_at) AS ended_at, count(*) AS failures,
       if(count(next_at) = count(*), max(next_at), NULL) AS recovered_at,
       count(DISTINCT (topic, partition_no, record_offset)) FILTER (NOT ever_written) AS never_written
FROM writes
WHERE NOT was_written
GROUP BY group_id, island
