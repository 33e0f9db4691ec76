-- uses: log_notes
WITH stamped AS (
    SELECT *, try_cast(note_ts AS TIMESTAMPTZ) AS stamped_at
    FROM log_notes
    WHERE regexp_full_match(
        note_ts, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)')
)
SELECT topic, partition_no, record_offset, stamped_at, epoch_us(record_ts) - epoch_us(stamped_at) AS delay_micros,
       if(delay_micros > 0, 'late', 'ahead') AS kind
FROM stamped
WHERE abs(delay_micros) > 300000000
