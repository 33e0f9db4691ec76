-- uses: log_records
SELECT *, cleanup_policy IS NOT DISTINCT FROM 'compact' AS is_compacted,
       if(retention_ms < 0, NULL,
          make_timestamptz(epoch_us(record_ts) + coalesce(retention_ms, 604800000) * 1000)) AS expires_at,
       coalesce(expires_at < TIMESTAMPTZ '2025-03-31 00:00:00+00', false) AS is_expired
FROM log_records
LEFT JOIN topics USING (topic)
