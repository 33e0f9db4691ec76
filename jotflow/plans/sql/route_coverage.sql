-- uses: log_notes
WITH traffic AS (
    SELECT category, count(*) AS n, count(DISTINCT topic) AS topic_count, max(record_ts) AS last_seen
    FROM log_notes
    WHERE category IS NOT NULL
    GROUP BY category
)
SELECT category,
       CASE WHEN routes.category IS NULL THEN 'no_route' WHEN n IS NULL THEN 'unused'
            WHEN coalesce(destination, '') = '' THEN 'dropped' ELSE 'routed' END AS coverage,
       coalesce(n, 0) AS notes, coalesce(topic_count, 0) AS topics, last_seen,
       coalesce(n / sum(n) OVER (), 0) AS note_share
FROM traffic
FULL JOIN routes USING (category)
