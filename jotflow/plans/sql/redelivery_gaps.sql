WITH arrivals AS (
    SELECT topic, epoch_us(delivered_at) - lag(epoch_us(delivered_at)) OVER in_order AS gap
    FROM (SELECT DISTINCT * FROM log_deliveries)
    WINDOW in_order AS (PARTITION BY topic, partition_no, record_offset ORDER BY delivered_at, delivery_id)
)
SELECT topic, count(*) - count(gap) AS records, count(gap) AS redeliveries,
       count(*) FILTER (gap > 7 * 86400e6) AS forgotten, max(gap) AS longest_gap_micros
FROM arrivals
GROUP BY topic
