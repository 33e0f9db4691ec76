-- uses: routed_notes
SELECT topic, partition_no, record_offset, category, destination, route_kind
FROM routed_notes
