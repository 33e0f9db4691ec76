-- uses: task_tags
-- The built-in edit distance counts bytes, so the edits are spelt out on code points.
WITH RECURSIVE tags AS MATERIALIZED (
    SELECT tag, count(*) AS task_count FROM task_tags GROUP BY tag
), shortened AS MATERIALIZED (
    SELECT tag, place, left(tag, place) || substr(tag, place + 2) AS rest
    FROM (SELECT tag, unnest(range(length(tag))) AS place FROM tags WHERE length(tag) >= 5)
), edits AS MATERIALIZED (
    SELECT a.tag, b.tag AS other FROM shortened a JOIN shortened b USING (place, rest)
    UNION
    SELECT unnest([tag, rest]), unnest([rest, tag]) FROM shortened WHERE rest IN (SELECT tag FROM shortened)
), reach AS (
    SELECT tag, tag AS other FROM tags
    UNION
    SELECT reach.tag, edits.other FROM reach JOIN edits ON edits.tag = reach.other
)
SELECT t.tag, t.task_count, first(m.tag ORDER BY m.task_count DESC, m.tag) AS family_tag, count(*) AS family_size
FROM reach
JOIN tags t USING (tag)
JOIN tags m ON m.tag = other
GROUP BY t.tag, t.task_count
