WITH gaps AS (
    SELECT *, epoch_us(sent_at) - lag(epoch_us(sent_at)) OVER (PARTITION BY producer_id ORDER BY sent_at) AS gap
    FROM (SELECT DISTINCT * FROM receipts)
), numbered AS (
    SELECT *, count(*) FILTER (gap > 300000000) OVER (PARTITION BY producer_id ORDER BY sent_at) AS burst_no FROM gaps
)
SELECT producer_id, min(sent_at) AS started_at, max(sent_at) AS ended_at, count(*) AS sends, count(err) AS failed
FROM numbered
GROUP BY producer_id, burst_no
