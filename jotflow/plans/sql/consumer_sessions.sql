WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY group_id, topic, partition_no, record_offset ORDER BY attempted_at, attempt_id) AS try_no
    FROM (SELECT DISTINCT * FROM attempts)
)
SELECT group_id, session_id, min(attempted_at) AS started_at, max(attempted_at) AS ended_at, count(*) AS tries,
       count(*) FILTER (was_written AND was_committed) AS processed,
       count(*) FILTER (NOT was_written AND err IN ('bad_record', 'no_route')) AS skipped,
       tries - processed - skipped AS failed,
       count(*) FILTER (try_no > 1) AS redelivered
FROM numbered
GROUP BY group_id, session_id
