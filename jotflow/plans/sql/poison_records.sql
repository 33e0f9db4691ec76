-- uses: dead_letter_records, log_records
WITH crashing AS (
    SELECT group_id, topic, partition_no, record_offset, count(DISTINCT attempt_id) AS crashes,
           min(attempted_at) AS first_crash_at, max(attempted_at) AS last_crash_at
    FROM attempts
    WHERE err = 'crash'
    GROUP BY ALL
    HAVING crashes >= 2
), poison AS (
    SELECT c.*, reason, NOT EXISTS (
        SELECT 1 FROM attempts a
        WHERE a.group_id = c.group_id AND a.topic = c.topic AND a.partition_no = c.partition_no
          AND a.was_committed AND a.record_offset >= c.record_offset) AS blocking
    FROM crashing c
    LEFT JOIN dead_letter_records USING (topic, partition_no, record_offset)
)
SELECT *, if(blocking, (
    SELECT count(*) FROM log_records r
    WHERE r.topic = p.topic AND r.partition_no = p.partition_no AND r.record_offset > p.record_offset), 0)
    AS records_behind
FROM poison p
