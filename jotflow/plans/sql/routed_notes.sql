-- uses: log_notes
SELECT n.*, nullif(r.destination, '') AS destination,
       CASE WHEN coalesce(r.destination, '') = '' THEN 'unroutable'
            WHEN r.category = n.category THEN 'matched'
            ELSE 'fallback' END AS route_kind
FROM log_notes n
LEFT JOIN routes own ON own.category = n.category
LEFT JOIN routes r ON r.category = coalesce(own.category, '_default')
