-- uses: routed_notes
SELECT make_timestamptz(epoch_us(date_trunc('hour', make_timestamp(epoch_us(record_ts))))) AS hour_start, destination,
       count(*) AS notes, count(*) FILTER (route_kind = 'fallback') AS fallback,
       count(*) FILTER (len(tag_list) = 0) AS untagged
FROM routed_notes
WHERE destination IS NOT NULL
GROUP BY ALL
