-- uses: task_tags
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY tag) AS task_count FROM task_tags)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS together, a.task_count AS tasks_a, b.task_count AS tasks_b,
       together / (tasks_a + tasks_b - together) AS jaccard, count(*) FILTER (a.first_place < b.first_place) AS a_first
FROM counted a
JOIN counted b ON a.task_id = b.task_id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.task_count, b.task_count
