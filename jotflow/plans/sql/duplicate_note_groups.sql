-- uses: log_notes
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY topic, record_ts, partition_no, record_offset) AS n FROM log_notes
), links AS MATERIALIZED (
    SELECT a.n, b.n AS other FROM numbered a JOIN numbered b USING (topic, note_id)
    UNION
    SELECT a.n, b.n FROM numbered a JOIN numbered b USING (topic, title, content) WHERE title NOT IN ('', 'Untitled')
), reach AS (
    SELECT n, n AS other FROM numbered
    UNION
    SELECT reach.n, links.other FROM reach JOIN links ON links.n = reach.other
), grouped AS (
    SELECT reach.n, min(other) AS first_n, count(*) AS group_size, count(DISTINCT note_id) AS group_ids
    FROM reach JOIN numbered ON numbered.n = other
    GROUP BY reach.n
)
SELECT r.topic, r.partition_no, r.record_offset, f.partition_no AS first_partition, f.record_offset AS first_offset,
       group_size, group_ids
FROM grouped
JOIN numbered r USING (n)
JOIN numbered f ON f.n = first_n
WHERE group_size >= 2
