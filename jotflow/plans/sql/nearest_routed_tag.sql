-- uses: task_tags
WITH RECURSIVE neighbours AS MATERIALIZED (
    SELECT DISTINCT a.tag, b.tag AS other FROM task_tags a JOIN task_tags b USING (task_id)
), reached(tag, hops, routed_tag) USING KEY (tag) AS (
    SELECT category, 0, category FROM routes WHERE category <> '_default' AND destination <> ''
    UNION ALL
    SELECT other, min(hops) + 1, min(routed_tag)
    FROM reached JOIN neighbours USING (tag)
    WHERE other NOT IN (SELECT tag FROM recurring.reached)
    GROUP BY other
)
SELECT tag, hops, routed_tag, destination
FROM (SELECT DISTINCT tag FROM task_tags)
LEFT JOIN reached USING (tag)
LEFT JOIN routes ON category = routed_tag
