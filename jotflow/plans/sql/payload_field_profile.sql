-- uses: checked_records
WITH members AS (
    SELECT topic, record_ts, unnest(json_keys(doc)) AS field_name, unnest(json_type(doc, '$.*')) AS kind
    FROM checked_records
    WHERE json_type(doc) = 'OBJECT'
)
SELECT field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(kind)
            ELSE 'number' END AS json_type,
       count(*) AS records, count(DISTINCT topic) AS topics, min(record_ts) AS first_seen, max(record_ts) AS last_seen
FROM members
GROUP BY ALL
