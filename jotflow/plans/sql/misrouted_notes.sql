-- uses: routed_notes
WITH tags AS (
    SELECT *, unnest(tag_list) AS better_tag, generate_subscripts(tag_list, 1)::INT AS tag_no
    FROM routed_notes
    WHERE route_kind = 'fallback'
)
SELECT topic, partition_no, record_offset, tags.category, better_tag, tag_no, r.destination AS better_destination
FROM tags
JOIN routes r ON r.category = better_tag AND r.category <> '_default' AND r.destination <> ''
QUALIFY row_number() OVER (PARTITION BY topic, partition_no, record_offset ORDER BY tag_no) = 1
