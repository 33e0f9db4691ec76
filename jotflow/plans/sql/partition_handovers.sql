SELECT group_id, topic, partition_no, attempt_id, lag(session_id) OVER in_order AS from_session,
       session_id AS to_session, attempted_at AS resumed_at,
       epoch_us(attempted_at) - lag(epoch_us(attempted_at)) OVER in_order AS pause_micros,
       greatest(0, lag(record_offset) OVER in_order + 1 - record_offset) AS offsets_repeated
FROM (SELECT DISTINCT * FROM attempts)
WINDOW in_order AS (PARTITION BY group_id, topic, partition_no ORDER BY attempted_at, attempt_id)
QUALIFY from_session <> to_session
