-- uses: log_records, route_notes
SELECT topic, log_date, count(*) AS records,
       count(*) FILTER (route_kind IS NULL) AS malformed,
       count(*) FILTER (route_kind = 'unroutable') AS unroutable,
       count(destination) AS processed,
       count(*) FILTER (route_kind = 'fallback') AS fallback
FROM log_records
LEFT JOIN route_notes USING (topic, partition_no, record_offset)
GROUP BY topic, log_date
