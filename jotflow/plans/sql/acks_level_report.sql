WITH days AS (
    SELECT acks, make_timestamp(epoch_us(sent_at))::DATE AS send_date, count(*) AS sends,
           count(err) / count(*) AS failure_rate,
           list_sort(list(epoch_us(reported_at) - epoch_us(sent_at)) FILTER (err IS NULL AND reported_at >= sent_at))
               AS sorted_waits
    FROM (SELECT DISTINCT * FROM receipts)
    GROUP BY ALL
)
SELECT * EXCLUDE (sorted_waits), coalesce(len(sorted_waits), 0) AS waits, list_avg(sorted_waits) AS mean_micros,
       sorted_waits[ceil(waits * 0.5)::BIGINT] AS p50_micros, sorted_waits[ceil(waits * 0.99)::BIGINT] AS p99_micros
FROM days
